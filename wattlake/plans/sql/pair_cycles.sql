-- uses: rt_spike_intervals, daily_price_bands, dispatch_backtest
-- Charge and discharge legs of the backtest paired into valued cycles per point-day.
WITH RECURSIVE a AS (
  SELECT settlement_point, CAST(interval_start AS DATE) AS date, action, mwh, price,
         row_number() OVER (PARTITION BY settlement_point, CAST(interval_start AS DATE)
                            ORDER BY interval_start, CASE WHEN market = 'DA' THEN 0 ELSE 1 END,
                                     CASE WHEN dst_flag = 'Y' THEN 1 ELSE 0 END) AS i
  FROM dispatch_backtest
), legs AS (
  SELECT settlement_point, date, CAST(0 AS BIGINT) AS i, CAST(0 AS DOUBLE) AS cm, CAST(0 AS DOUBLE) AS cv, 0 AS cn, CAST(0 AS DOUBLE) AS dm,
         CAST(0 AS DOUBLE) AS dv, 0 AS dn,
         0 AS n, CAST(0 AS DOUBLE) AS mwh, CAST(0 AS DOUBLE) AS rev
  FROM (SELECT DISTINCT settlement_point, date FROM a)
  UNION ALL
  SELECT settlement_point, date, i,
         CASE WHEN done THEN 0.0 ELSE cm END, CASE WHEN done THEN 0.0 ELSE cv END, CASE WHEN done THEN 0 ELSE cn END,
         CASE WHEN done THEN 0.0 ELSE dm END, CASE WHEN done THEN 0.0 ELSE dv END, CASE WHEN done THEN 0 ELSE dn END,
         n + CASE WHEN done THEN 1 ELSE 0 END,
         mwh + CASE WHEN done THEN least(cm, dm) ELSE 0.0 END,
         rev + CASE WHEN done THEN least(cm, dm) * (coalesce(dv / nullif(dm, 0), 0) - coalesce(cv / nullif(cm, 0), 0)) * 0.85
                   ELSE 0.0 END
  FROM (
    SELECT *, cn > 0 AND dn > 0 AS done FROM (
      SELECT l.settlement_point, l.date, x.i, l.n, l.mwh, l.rev,
             l.cm + CASE WHEN x.action = 'charge' THEN x.mwh ELSE 0.0 END AS cm,
             l.cv + CASE WHEN x.action = 'charge' THEN x.mwh * x.price ELSE 0.0 END AS cv,
             l.cn + CASE WHEN x.action = 'charge' THEN 1 ELSE 0 END AS cn,
             l.dm + CASE WHEN x.action = 'charge' THEN 0.0 ELSE x.mwh END AS dm,
             l.dv + CASE WHEN x.action = 'charge' THEN 0.0 ELSE x.mwh * x.price END AS dv,
             l.dn + CASE WHEN x.action = 'charge' THEN 0 ELSE 1 END AS dn
      FROM legs l JOIN a x ON x.settlement_point = l.settlement_point AND x.date = l.date AND x.i = l.i + 1
    )
  )
)
SELECT settlement_point, date, CAST(n AS BIGINT) AS n_cycles, mwh AS cycle_mwh, rev AS revenue
FROM legs
QUALIFY i = max(i) OVER (PARTITION BY settlement_point, date) AND n > 0
