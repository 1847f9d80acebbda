-- uses: annualized_breakdown
-- Top 20 batteries by revenue per MW-year.
SELECT CAST(row_number() OVER (ORDER BY revenue_per_mw_year DESC NULLS LAST, resource_name) AS INTEGER) AS rank,
       resource_name, revenue_per_mw_year, total_annual, capacity_mw,
       CASE WHEN total_annual = 0 THEN 0.0 ELSE energy_annual / total_annual END AS energy_share,
       CASE WHEN total_annual = 0 THEN 0.0 ELSE ancillary_annual / total_annual END AS ancillary_share
FROM annualized_breakdown
ORDER BY revenue_per_mw_year DESC NULLS LAST, resource_name
LIMIT 20
