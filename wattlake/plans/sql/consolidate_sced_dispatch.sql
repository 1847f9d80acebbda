-- 5-minute dispatch disclosure without re-posted copies, with market-calendar columns.
SELECT sced_timestamp, repeated_hour_flag, resource_name, resource_type,
       CAST(sced_timestamp AS DATE) AS delivery_date, hour(sced_timestamp) + 1 AS hour_ending,
       CAST(minute(sced_timestamp) // 15 AS INTEGER) AS slot15,
       date_trunc('hour', sced_timestamp) + to_minutes(CAST(minute(sced_timestamp) // 15 * 15 AS BIGINT)) AS interval_start,
       * EXCLUDE (sced_timestamp, repeated_hour_flag, resource_name, resource_type)
FROM (SELECT DISTINCT ON (sced_timestamp, repeated_hour_flag, resource_name) * FROM sced_dispatch)
