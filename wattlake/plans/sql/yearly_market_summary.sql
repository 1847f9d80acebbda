-- uses: annual_revenue
-- Per year fleet totals, stream shares and intensities.
WITH g AS (
  SELECT year, count(*) AS n_resources, count(*) FILTER (WHERE total > 0) AS active_resources,
         sum(capacity_mw) AS total_mw, sum(rt_energy) AS rt_revenue, sum(dam_energy) AS dam_revenue,
         sum(ancillary) AS ancillary_revenue, sum(total) AS total_revenue
  FROM annual_revenue GROUP BY year
)
SELECT year, n_resources, active_resources, total_mw, rt_revenue, dam_revenue, ancillary_revenue, total_revenue,
       CASE WHEN total_revenue = 0 THEN 0.0 ELSE rt_revenue / total_revenue END AS rt_share,
       CASE WHEN total_revenue = 0 THEN 0.0 ELSE dam_revenue / total_revenue END AS dam_share,
       CASE WHEN total_revenue = 0 THEN 0.0 ELSE ancillary_revenue / total_revenue END AS ancillary_share,
       CASE WHEN n_resources = 0 THEN 0.0 ELSE total_revenue / n_resources END AS mean_per_resource,
       CASE WHEN coalesce(total_mw, 0) = 0 THEN 0.0 ELSE total_revenue / total_mw END AS revenue_per_mw
FROM g
