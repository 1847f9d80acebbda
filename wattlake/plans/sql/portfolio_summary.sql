-- uses: annualized_breakdown
-- One-row fleet summary.
SELECT count(*) AS n_resources, sum(capacity_mw) AS total_mw, sum(total_annual) AS total_revenue,
       CASE WHEN coalesce(sum(total_annual), 0) = 0 THEN 0.0 ELSE sum(energy_annual) / sum(total_annual) END AS energy_share,
       CASE WHEN coalesce(sum(total_annual), 0) = 0 THEN 0.0 ELSE sum(ancillary_annual) / sum(total_annual) END AS ancillary_share,
       CASE WHEN coalesce(sum(capacity_mw), 0) = 0 THEN 0.0 ELSE sum(total_annual) / sum(capacity_mw) END AS revenue_per_mw_year
FROM annualized_breakdown
