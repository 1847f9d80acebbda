-- uses: consolidate_dam_prices, consolidate_rt_prices
-- Trading intervals of the blended heuristic: all day-ahead hours plus real-time spikes, for 100 MW.
WITH da AS (SELECT settlement_point, delivery_date AS date, hour_ending AS he, dst_flag, hour_start AS ts, price
            FROM consolidate_dam_prices WHERE price IS NOT NULL),
     rt AS (SELECT settlement_point, delivery_date AS date, delivery_hour AS he, dst_flag, interval_start AS ts, price
            FROM consolidate_rt_prices WHERE price IS NOT NULL),
     both_days AS (SELECT DISTINCT settlement_point, date FROM da
                   INTERSECT SELECT DISTINCT settlement_point, date FROM rt),
     spikes AS (
  SELECT rt.settlement_point, rt.date, rt.he, rt.dst_flag, rt.ts, rt.price
  FROM rt JOIN both_days USING (settlement_point, date)
  LEFT JOIN da ON da.settlement_point = rt.settlement_point AND da.date = rt.date AND da.he = rt.he
              AND da.dst_flag = rt.dst_flag
  WHERE rt.price > coalesce(da.price + 10, 50)
)
SELECT da.settlement_point, da.date, da.ts AS interval_start, da.dst_flag, 'DA' AS market, da.price,
       greatest(0.0, 100.0 - 25.0 * (SELECT count(*) FROM spikes s WHERE s.settlement_point = da.settlement_point
                                      AND s.date = da.date AND s.he = da.he AND s.dst_flag = da.dst_flag)) AS available_mw
FROM da JOIN both_days USING (settlement_point, date)
UNION ALL
SELECT settlement_point, date, ts, dst_flag, 'RT', price, 100.0 FROM spikes
