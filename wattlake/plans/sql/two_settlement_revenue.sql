-- uses: storage_master_list, resolved_settlement_points, consolidate_rt_prices, dam_energy_revenue
-- Day-ahead energy revenue plus the metered deviation from the award at the real-time price.
WITH cur AS (
  SELECT resource_code, interval_time, interval_number, arg_max(interval_value, received_at) AS v
  FROM meter_readings GROUP BY 1, 2, 3
), r AS (
  SELECT c.resource_code AS resource_name, c.v, CAST(c.interval_time AS DATE) AS d, hour(c.interval_time) + 1 AS h,
         minute(c.interval_time) // 15 + 1 AS i, p.settlement_point,
         CASE WHEN hour(c.interval_time) = 1
                   AND c.interval_number = hour(c.interval_time) * 4 + minute(c.interval_time) // 15 + 5
              THEN 'Y' ELSE 'N' END AS f
  FROM cur c JOIN resolved_settlement_points p ON p.resource_name = c.resource_code
  WHERE c.v IS NOT NULL
), px AS (SELECT * FROM consolidate_rt_prices WHERE price IS NOT NULL),
  award AS (
  SELECT trim(resource_name) AS resource_name, CAST(try_strptime(trim(delivery_date), '%m/%d/%Y') AS DATE) AS d, hour_ending AS h,
         coalesce(upper(trim(repeated_hour_flag)), 'N') AS f, coalesce(sum(awarded_quantity), 0) AS mw
  FROM dam_awards WHERE resource_type = 'PWRSTR' GROUP BY 1, 2, 3, 4
), priced AS (
  SELECT r.resource_name, r.d, r.v - coalesce(a.mw, 0) / 4 AS deviation, coalesce(n.price, hb.price) AS price
  FROM r
  LEFT JOIN px n ON n.settlement_point = r.settlement_point AND n.delivery_date = r.d AND n.delivery_hour = r.h
                 AND n.delivery_interval = r.i AND n.dst_flag = r.f
  LEFT JOIN px hb ON hb.settlement_point = 'HB_COASTAL' AND hb.delivery_date = r.d AND hb.delivery_hour = r.h
                 AND hb.delivery_interval = r.i AND hb.dst_flag = r.f
  LEFT JOIN award a ON a.resource_name = r.resource_name AND a.d = r.d AND a.h = r.h AND a.f = r.f
), days AS (
  SELECT resource_name, d AS delivery_date, count(*) AS n_intervals, sum(deviation) AS deviation_mwh,
         sum(deviation * price) AS deviation_revenue
  FROM priced WHERE price IS NOT NULL GROUP BY 1, 2
)
SELECT resource_name, delivery_date, n_intervals, coalesce(net_revenue, 0) AS day_ahead_revenue, deviation_mwh, deviation_revenue,
       coalesce(net_revenue, 0) + deviation_revenue AS energy_revenue
FROM days LEFT JOIN dam_energy_revenue USING (resource_name, delivery_date)
