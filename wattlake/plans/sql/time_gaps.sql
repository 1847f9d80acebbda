-- uses: consolidate_rt_prices
-- Short holes (over 15 and under 60 minutes) in each point's real-time price series.
WITH t AS (SELECT DISTINCT settlement_point, interval_start FROM consolidate_rt_prices),
     p AS (SELECT settlement_point, lag(interval_start) OVER (PARTITION BY settlement_point ORDER BY interval_start) AS gap_start,
                  interval_start AS gap_end FROM t)
SELECT settlement_point, gap_start, gap_end, CAST(date_diff('minute', gap_start, gap_end) AS BIGINT) AS gap_minutes
FROM p WHERE gap_start IS NOT NULL AND date_diff('minute', gap_start, gap_end) > 15
         AND date_diff('minute', gap_start, gap_end) < 60
