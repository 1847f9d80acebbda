-- uses: consolidate_dam_prices, consolidate_rt_prices
-- TB1/TB2/TB4 arbitrage windows of every point and day in both markets, for a 100 MW battery.
WITH p AS (
  SELECT settlement_point, delivery_date AS date, 'DA' AS market, hour_start AS ts, dst_flag, price,
         60 AS step, 1 AS per_hour FROM consolidate_dam_prices WHERE price IS NOT NULL
  UNION ALL
  SELECT settlement_point, delivery_date, 'RT', interval_start, dst_flag, price, 15, 4
  FROM consolidate_rt_prices WHERE price IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY settlement_point, date, market
                               ORDER BY price, ts, CASE WHEN dst_flag = 'Y' THEN 1 ELSE 0 END) AS rn,
         count(*) OVER (PARTITION BY settlement_point, date, market) AS n
  FROM p
), w AS (
  SELECT settlement_point, date, market, x AS x_hours, max(n) AS n, max(per_hour) AS per_hour,
         avg(price) FILTER (WHERE rn <= per_hour * x) AS lo,
         avg(price) FILTER (WHERE rn > n - per_hour * x) AS hi,
         min(ts) FILTER (WHERE rn <= per_hour * x) AS charge_start,
         max(ts + to_minutes(CAST(step AS BIGINT))) FILTER (WHERE rn <= per_hour * x) AS charge_end,
         min(ts) FILTER (WHERE rn > n - per_hour * x) AS discharge_start,
         max(ts + to_minutes(CAST(step AS BIGINT))) FILTER (WHERE rn > n - per_hour * x) AS discharge_end
  FROM r CROSS JOIN (SELECT unnest([1, 2, 4]) AS x) xs
  GROUP BY settlement_point, date, market, x
)
SELECT settlement_point, date, market, CAST(x_hours AS INTEGER) AS x_hours, hi - lo AS spread,
       100.0 * x_hours * (hi - lo) * 0.85 AS revenue, charge_start, charge_end, discharge_start, discharge_end
FROM w WHERE n >= 2 * per_hour * x_hours AND hi - lo >= 5
