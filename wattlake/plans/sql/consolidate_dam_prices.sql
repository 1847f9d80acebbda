-- Clean hourly day-ahead prices: the later posting stamp wins.
SELECT delivery_date, hour_ending, dst_flag, settlement_point,
       CAST(delivery_date AS TIMESTAMP) + to_hours(CAST(hour_ending - 1 AS BIGINT)) AS hour_start,
       price, CAST(year(delivery_date) AS INTEGER) AS year
FROM (
  SELECT CAST(try_strptime(trim(delivery_date), '%m/%d/%Y') AS DATE) AS delivery_date,
         TRY_CAST(split_part(trim(CAST(hour_ending AS VARCHAR)), ':', 1) AS INTEGER) AS hour_ending,
         coalesce(upper(trim(dst_flag)), 'N') AS dst_flag,
         settlement_point, settlement_point_price AS price, source_file
  FROM dam_prices
) d
WHERE delivery_date IS NOT NULL AND hour_ending IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY settlement_point, delivery_date, hour_ending, dst_flag
  ORDER BY regexp_extract(source_file, '^[^.]*\.(\d{8}\.\d{6})', 1) DESC, source_file DESC) = 1
