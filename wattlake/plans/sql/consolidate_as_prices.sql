-- Clean hourly ancillary-service clearing prices (long): the later posting stamp wins.
SELECT delivery_date, hour_ending, dst_flag, service, mcpc
FROM (
  SELECT CAST(try_strptime(trim(delivery_date), '%m/%d/%Y') AS DATE) AS delivery_date,
         TRY_CAST(split_part(trim(CAST(hour_ending AS VARCHAR)), ':', 1) AS INTEGER) AS hour_ending,
         coalesce(upper(trim(dst_flag)), 'N') AS dst_flag,
         upper(trim(ancillary_type)) AS service, mcpc, source_file
  FROM as_prices
) a
WHERE delivery_date IS NOT NULL AND hour_ending IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY delivery_date, hour_ending, dst_flag, service
  ORDER BY regexp_extract(source_file, '^[^.]*\.(\d{8}\.\d{6})', 1) DESC, source_file DESC) = 1
