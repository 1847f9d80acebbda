-- Fleet dispatch mix of storage 5-minute rows.
WITH s AS (
  SELECT DISTINCT ON (sced_timestamp, repeated_hour_flag, resource_name) base_point
  FROM sced_dispatch WHERE resource_type = 'PWRSTR'
)
SELECT count(*) FILTER (WHERE base_point > 0) AS discharging, count(*) FILTER (WHERE base_point < 0) AS charging,
       count(*) FILTER (WHERE base_point = 0) AS idle, max(base_point) AS max_base_point,
       min(base_point) AS min_base_point
FROM s WHERE base_point IS NOT NULL
