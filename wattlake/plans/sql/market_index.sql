-- uses: annualized_breakdown
-- Revenue per MW-year benchmark over earning batteries, with fixed-position percentiles.
WITH v AS (
  SELECT list_sort(list(revenue_per_mw_year)) AS v, count(*) AS n, avg(revenue_per_mw_year) AS mean,
         median(revenue_per_mw_year) AS median
  FROM annualized_breakdown WHERE revenue_per_mw_year > 0
)
SELECT n, coalesce(mean, 0.0) AS mean, coalesce(median, 0.0) AS median,
       coalesce(v[CAST(floor(n / 4) AS BIGINT) + 1], 0.0) AS p25,
       coalesce(v[CAST(floor(3 * n / 4) AS BIGINT) + 1], 0.0) AS p75,
       coalesce(v[CAST(floor(0.9 * n) AS BIGINT) + 1], 0.0) AS p90
FROM v
