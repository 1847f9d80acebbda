-- uses: rt_spike_intervals
-- Per point and day: mean and fixed-position 10th and 90th percentile over the trading intervals.
SELECT settlement_point, date, n, mean_price,
       v[CAST(floor(n / 10) AS BIGINT) + 1] AS p10, v[CAST(floor(9 * n / 10) AS BIGINT) + 1] AS p90
FROM (SELECT settlement_point, date, count(*) AS n, avg(price) AS mean_price, list_sort(list(price)) AS v
      FROM rt_spike_intervals GROUP BY 1, 2)
