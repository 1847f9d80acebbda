-- uses: storage_master_list, resolved_settlement_points, consolidate_rt_prices
-- Real-time revenue per battery and day from settlement-meter energy.
WITH cur AS (
  SELECT resource_code, interval_time, interval_number, arg_max(interval_value, received_at) AS v
  FROM meter_readings GROUP BY 1, 2, 3
), r AS (
  SELECT c.resource_code AS resource_name, c.interval_time, c.v, CAST(c.interval_time AS DATE) AS d,
         hour(c.interval_time) + 1 AS h, minute(c.interval_time) // 15 + 1 AS i,
         CASE WHEN hour(c.interval_time) = 1
                   AND c.interval_number = hour(c.interval_time) * 4 + minute(c.interval_time) // 15 + 1 + 4
              THEN 'Y' ELSE 'N' END AS f, p.settlement_point
  FROM cur c JOIN resolved_settlement_points p ON p.resource_name = c.resource_code
  WHERE c.v IS NOT NULL AND c.v <> 0
), px AS (SELECT * FROM consolidate_rt_prices WHERE price IS NOT NULL),
  priced AS (
  SELECT r.resource_name, r.d, r.v, coalesce(n.price, hb.price) AS price
  FROM r
  LEFT JOIN px n ON n.settlement_point = r.settlement_point AND n.delivery_date = r.d AND n.delivery_hour = r.h
                 AND n.delivery_interval = r.i AND n.dst_flag = r.f
  LEFT JOIN px hb ON hb.settlement_point = 'HB_COASTAL' AND hb.delivery_date = r.d AND hb.delivery_hour = r.h
                 AND hb.delivery_interval = r.i AND hb.dst_flag = r.f
)
SELECT resource_name, d AS delivery_date, sum(v * price) AS metered_revenue, sum(v) AS net_mwh, count(*) AS n_intervals
FROM priced WHERE price IS NOT NULL GROUP BY 1, 2
