-- Clean 15-minute real-time prices: a correction file beats the original, then the later posting.
SELECT delivery_date, delivery_hour, delivery_interval, dst_flag, settlement_point, point_type,
       CAST(delivery_date AS TIMESTAMP)
         + to_minutes(CAST((delivery_hour - 1) * 60 + (delivery_interval - 1) * 15 AS BIGINT)) AS interval_start,
       price, CAST(year(delivery_date) AS INTEGER) AS year
FROM (
  SELECT CAST(try_strptime(trim(delivery_date), '%m/%d/%Y') AS DATE) AS delivery_date,
         TRY_CAST(delivery_hour AS INTEGER) AS delivery_hour,
         TRY_CAST(delivery_interval AS INTEGER) AS delivery_interval,
         coalesce(upper(trim(dst_flag)), 'N') AS dst_flag,
         settlement_point_name AS settlement_point,
         settlement_point_type AS point_type,
         settlement_point_price AS price,
         source_file
  FROM rt_prices
) r
WHERE delivery_date IS NOT NULL AND delivery_hour IS NOT NULL AND delivery_interval IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY settlement_point, delivery_date, delivery_hour, delivery_interval, dst_flag
  ORDER BY ends_with(source_file, '_corr.csv') DESC,
           regexp_extract(source_file, '^[^.]*\.(\d{8}\.\d{6})', 1) DESC,
           source_file DESC) = 1
