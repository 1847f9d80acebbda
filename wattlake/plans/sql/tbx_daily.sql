-- uses: consolidate_dam_prices, consolidate_rt_prices, unit_point_map, daily_price_bands
-- Per battery unit and day: TB2 day-ahead and real-time revenue at its point and size, and the blended backtest.
WITH RECURSIVE units AS (
  SELECT unit_name, settlement_point, capacity_mw AS mw, duration_hours AS dur FROM unit_point_map
  WHERE capacity_mw IS NOT NULL AND duration_hours IS NOT NULL
), da AS (SELECT settlement_point, delivery_date AS date, hour_ending AS he, dst_flag, hour_start AS ts, price
          FROM consolidate_dam_prices WHERE price IS NOT NULL),
   rt AS (SELECT settlement_point, delivery_date AS date, delivery_hour AS he, dst_flag, interval_start AS ts, price
          FROM consolidate_rt_prices WHERE price IS NOT NULL),
   p AS (SELECT settlement_point, date, 'DA' AS market, ts, dst_flag, price, 1 AS per_hour FROM da
         UNION ALL SELECT settlement_point, date, 'RT', ts, dst_flag, price, 4 FROM rt),
   r AS (SELECT *, row_number() OVER (PARTITION BY settlement_point, date, market
                                     ORDER BY price, ts, CASE WHEN dst_flag = 'Y' THEN 1 ELSE 0 END) AS rn,
                count(*) OVER (PARTITION BY settlement_point, date, market) AS n FROM p),
   w AS (SELECT settlement_point, date, market,
                avg(price) FILTER (WHERE rn > n - 2 * per_hour) - avg(price) FILTER (WHERE rn <= 2 * per_hour) AS spread,
                max(n) AS n, max(per_hour) AS per_hour
         FROM r GROUP BY 1, 2, 3),
   win AS (SELECT * FROM w WHERE n >= 4 * per_hour AND spread >= 5),
   days AS (SELECT DISTINCT settlement_point, date FROM p),
   both_days AS (SELECT DISTINCT settlement_point, date FROM da INTERSECT SELECT DISTINCT settlement_point, date FROM rt),
   spikes AS (
  SELECT rt.settlement_point, rt.date, rt.he, rt.dst_flag, rt.ts, rt.price
  FROM rt JOIN both_days USING (settlement_point, date)
  LEFT JOIN da ON da.settlement_point = rt.settlement_point AND da.date = rt.date AND da.he = rt.he
              AND da.dst_flag = rt.dst_flag
  WHERE rt.price > coalesce(da.price + 10, 50)
), iv1 AS (
  SELECT da.settlement_point, da.date, da.ts, da.dst_flag, 'DA' AS market, da.price,
         greatest(0.0, 1.0 - 0.25 * (SELECT count(*) FROM spikes s WHERE s.settlement_point = da.settlement_point
                                     AND s.date = da.date AND s.he = da.he AND s.dst_flag = da.dst_flag)) AS e
  FROM da JOIN both_days USING (settlement_point, date)
  UNION ALL
  SELECT settlement_point, date, ts, dst_flag, 'RT', price, 0.25 FROM spikes
), iv AS (
  SELECT v.*, d.dur, b.p10, b.p90, b.mean_price,
         row_number() OVER (PARTITION BY v.settlement_point, v.date, d.dur
                            ORDER BY v.ts, CASE WHEN v.market = 'DA' THEN 0 ELSE 1 END,
                                     CASE WHEN v.dst_flag = 'Y' THEN 1 ELSE 0 END) AS i
  FROM iv1 v JOIN (SELECT DISTINCT settlement_point, dur FROM units) d USING (settlement_point)
  JOIN daily_price_bands b USING (settlement_point, date)
), walk AS (
  SELECT settlement_point, date, dur, CAST(0 AS BIGINT) AS i, CAST(0.5 * dur AS DOUBLE) AS state,
         CAST(NULL AS VARCHAR) AS action, CAST(NULL AS DOUBLE) AS e, CAST(NULL AS DOUBLE) AS price
  FROM (SELECT DISTINCT settlement_point, date, dur FROM iv)
  UNION ALL
  SELECT settlement_point, date, dur, i,
         CASE WHEN action IS NULL THEN state
              WHEN action = 'charge' THEN least(dur, greatest(0.0, state + e * sqrt(0.85)))
              ELSE least(dur, greatest(0.0, state - e / sqrt(0.85))) END,
         action, e, price
  FROM (
    SELECT w.settlement_point, w.date, w.dur, x.i, w.state, x.e, x.price,
           CASE WHEN x.price > x.p90 AND w.state > 0.2 * w.dur THEN 'discharge'
                WHEN x.price < x.p10 AND w.state < 0.8 * w.dur THEN 'charge'
                WHEN x.market = 'RT' AND x.price > 1.5 * x.mean_price AND w.state > 0.1 * w.dur THEN 'discharge' END AS action
    FROM walk w JOIN iv x ON x.settlement_point = w.settlement_point AND x.date = w.date AND x.dur = w.dur AND x.i = w.i + 1
  )
), acts AS (
  SELECT settlement_point, date, dur, action, e, price, row_number() OVER (PARTITION BY settlement_point, date, dur ORDER BY i) AS j
  FROM walk WHERE action IS NOT NULL
), legs AS (
  SELECT settlement_point, date, dur, CAST(0 AS BIGINT) AS j, CAST(0 AS DOUBLE) AS cm, CAST(0 AS DOUBLE) AS cv, 0 AS cn,
         CAST(0 AS DOUBLE) AS dm, CAST(0 AS DOUBLE) AS dv, 0 AS dn, CAST(0 AS DOUBLE) AS rev
  FROM (SELECT DISTINCT settlement_point, date, dur FROM acts)
  UNION ALL
  SELECT settlement_point, date, dur, j,
         CASE WHEN done THEN 0.0 ELSE cm END, CASE WHEN done THEN 0.0 ELSE cv END, CASE WHEN done THEN 0 ELSE cn END,
         CASE WHEN done THEN 0.0 ELSE dm END, CASE WHEN done THEN 0.0 ELSE dv END, CASE WHEN done THEN 0 ELSE dn END,
         rev + CASE WHEN done THEN least(cm, dm) * (coalesce(dv / nullif(dm, 0), 0) - coalesce(cv / nullif(cm, 0), 0)) * 0.85
                    ELSE 0.0 END
  FROM (
    SELECT *, cn > 0 AND dn > 0 AS done FROM (
      SELECT l.settlement_point, l.date, l.dur, x.j, l.rev,
             l.cm + CASE WHEN x.action = 'charge' THEN x.e ELSE 0.0 END AS cm,
             l.cv + CASE WHEN x.action = 'charge' THEN x.e * x.price ELSE 0.0 END AS cv,
             l.cn + CASE WHEN x.action = 'charge' THEN 1 ELSE 0 END AS cn,
             l.dm + CASE WHEN x.action = 'charge' THEN 0.0 ELSE x.e END AS dm,
             l.dv + CASE WHEN x.action = 'charge' THEN 0.0 ELSE x.e * x.price END AS dv,
             l.dn + CASE WHEN x.action = 'charge' THEN 0 ELSE 1 END AS dn
      FROM legs l JOIN acts x ON x.settlement_point = l.settlement_point AND x.date = l.date AND x.dur = l.dur
                             AND x.j = l.j + 1
    )
  )
), blended AS (
  SELECT settlement_point, date, dur, rev FROM legs QUALIFY j = max(j) OVER (PARTITION BY settlement_point, date, dur)
)
SELECT u.unit_name, d.date, u.settlement_point,
       coalesce(u.mw * 2 * wd.spread * 0.85, 0.0) AS da_revenue,
       coalesce(u.mw * 2 * wr.spread * 0.85, 0.0) AS rt_revenue,
       coalesce(b.rev * u.mw, 0.0) AS blended_revenue,
       coalesce(wd.spread, 0.0) AS da_spread, coalesce(wr.spread, 0.0) AS rt_spread,
       CASE WHEN wd.spread IS NULL AND wr.spread IS NULL THEN 0.0
            WHEN u.mw * u.dur = 0 THEN 0.0 ELSE (u.mw * 2) / (u.mw * u.dur) END AS cycles
FROM units u JOIN days d USING (settlement_point)
LEFT JOIN win wd ON wd.settlement_point = u.settlement_point AND wd.date = d.date AND wd.market = 'DA'
LEFT JOIN win wr ON wr.settlement_point = u.settlement_point AND wr.date = d.date AND wr.market = 'RT'
LEFT JOIN blended b ON b.settlement_point = u.settlement_point AND b.date = d.date AND b.dur = u.dur
