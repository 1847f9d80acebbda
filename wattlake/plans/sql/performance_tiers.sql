-- uses: annualized_breakdown, market_index
-- Percentile rank, tier and gap to the market median of every battery.
WITH r AS (
  SELECT resource_name, revenue_per_mw_year,
         row_number() OVER (ORDER BY CASE WHEN revenue_per_mw_year IS NULL OR isinf(revenue_per_mw_year)
                                               OR isnan(revenue_per_mw_year) THEN 0.0
                                          ELSE revenue_per_mw_year END DESC, resource_name) - 1 AS i,
         count(*) OVER () AS n
  FROM annualized_breakdown
), p AS (SELECT resource_name, revenue_per_mw_year, 100.0 * (1 - i / n) AS percentile_rank FROM r)
SELECT resource_name, revenue_per_mw_year, percentile_rank,
       CASE WHEN percentile_rank >= 90 THEN 'Top 10%' WHEN percentile_rank >= 75 THEN 'Top 25%'
            WHEN percentile_rank >= 50 THEN 'Above Median' WHEN percentile_rank >= 25 THEN 'Below Median'
            ELSE 'Bottom 25%' END AS tier,
       CASE WHEN m.median = 0 THEN NULL ELSE 100 * (revenue_per_mw_year - m.median) / m.median END AS gap_to_median_pct
FROM p CROSS JOIN market_index m
