-- uses: rt_spike_intervals, daily_price_bands
-- Greedy blended dispatch of a 100 MW, 200 MWh battery per point-day, walked interval by interval.
WITH RECURSIVE iv AS (
  SELECT s.settlement_point, s.date, s.interval_start AS ts, s.dst_flag, s.market, s.price,
         s.available_mw * CASE WHEN s.market = 'DA' THEN 1.0 ELSE 0.25 END AS e, b.p10, b.p90, b.mean_price,
         row_number() OVER (PARTITION BY s.settlement_point, s.date
                            ORDER BY s.interval_start, CASE WHEN s.market = 'DA' THEN 0 ELSE 1 END,
                                     CASE WHEN s.dst_flag = 'Y' THEN 1 ELSE 0 END) AS i
  FROM rt_spike_intervals s JOIN daily_price_bands b USING (settlement_point, date)
), walk AS (
  SELECT settlement_point, date, CAST(0 AS BIGINT) AS i, CAST(100.0 AS DOUBLE) AS state, CAST(NULL AS VARCHAR) AS action,
         CAST(NULL AS DOUBLE) AS mwh, CAST(NULL AS DOUBLE) AS price, CAST(NULL AS TIMESTAMP) AS ts,
         CAST(NULL AS VARCHAR) AS dst_flag, CAST(NULL AS VARCHAR) AS market
  FROM (SELECT DISTINCT settlement_point, date FROM iv)
  UNION ALL
  SELECT settlement_point, date, i, 
         CASE WHEN action IS NULL THEN state
              WHEN action = 'charge' THEN least(200.0, greatest(0.0, state + e * sqrt(0.85)))
              ELSE least(200.0, greatest(0.0, state - e / sqrt(0.85))) END,
         action, e, price, ts, dst_flag, market
  FROM (
    SELECT w.settlement_point, w.date, x.i, w.state, x.e, x.price, x.ts, x.dst_flag, x.market,
           CASE WHEN x.price > x.p90 AND w.state > 40 THEN 'discharge'
                WHEN x.price < x.p10 AND w.state < 160 THEN 'charge'
                WHEN x.market = 'RT' AND x.price > 1.5 * x.mean_price AND w.state > 20 THEN 'discharge' END AS action
    FROM walk w JOIN iv x ON x.settlement_point = w.settlement_point AND x.date = w.date AND x.i = w.i + 1
  )
)
SELECT settlement_point, ts AS interval_start, dst_flag, market, action, mwh, price, state AS state_mwh
FROM walk WHERE action IS NOT NULL
