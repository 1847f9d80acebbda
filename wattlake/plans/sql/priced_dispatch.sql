-- uses: consolidate_rt_prices, resolved_settlement_points
-- Battery dispatch runs with the 15-minute real-time price: own point, else the fallback hub.
WITH runs AS (
  SELECT DISTINCT ON (sced_timestamp, repeated_hour_flag, resource_name)
         trim(resource_name) AS resource_name, sced_timestamp, repeated_hour_flag, base_point
  FROM sced_dispatch WHERE resource_type = 'PWRSTR'
), keyed AS (
  SELECT r.*, p.settlement_point,
         CAST(r.sced_timestamp AS DATE) AS d, hour(r.sced_timestamp) + 1 AS h,
         minute(r.sced_timestamp) // 15 + 1 AS i, coalesce(upper(trim(r.repeated_hour_flag)), 'N') AS f
  FROM runs r JOIN resolved_settlement_points p USING (resource_name)
), px AS (SELECT * FROM consolidate_rt_prices WHERE price IS NOT NULL)
SELECT k.resource_name, k.sced_timestamp, k.repeated_hour_flag, k.settlement_point, k.base_point,
       coalesce(n.price, h.price) AS price, CASE WHEN n.price IS NOT NULL THEN 'node' ELSE 'hub' END AS price_source
FROM keyed k
LEFT JOIN px n ON n.settlement_point = k.settlement_point AND n.delivery_date = k.d AND n.delivery_hour = k.h
               AND n.delivery_interval = k.i AND n.dst_flag = k.f
LEFT JOIN px h ON h.settlement_point = 'HB_COASTAL' AND h.delivery_date = k.d AND h.delivery_hour = k.h
               AND h.delivery_interval = k.i AND h.dst_flag = k.f
WHERE coalesce(n.price, h.price) IS NOT NULL
