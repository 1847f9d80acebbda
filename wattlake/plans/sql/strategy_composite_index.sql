-- uses: annualized_breakdown, rt_energy_revenue
-- Benchmark of each operating strategy, and their weighted blend.
WITH fleet AS (
  SELECT b.revenue_per_mw_year AS v,
         CASE WHEN coalesce(r.mwh, 0) / (b.capacity_mw * 2 * b.days) < 0.5 THEN 'conservative'
              WHEN CASE WHEN total_annual = 0 THEN 0 ELSE energy_annual / total_annual END > 0.7 THEN 'energy'
              WHEN CASE WHEN total_annual = 0 THEN 0 ELSE energy_annual / total_annual END < 0.3 THEN 'ancillary'
              ELSE 'balanced' END AS strategy
  FROM annualized_breakdown b
  LEFT JOIN (SELECT resource_name, sum(discharged_mwh) AS mwh FROM rt_energy_revenue GROUP BY 1) r USING (resource_name)
  WHERE b.capacity_mw > 0
), g AS (
  SELECT count(*) AS n_resources,
         list_sort(list(v) FILTER (WHERE strategy = 'energy')) AS e, list_sort(list(v) FILTER (WHERE strategy = 'ancillary')) AS a,
         median(v) FILTER (WHERE strategy = 'balanced') AS balanced, median(v) FILTER (WHERE strategy = 'conservative') AS conservative
  FROM fleet
), s AS (
  SELECT e[CAST(floor(3 * len(e) / 4) AS BIGINT) + 1] AS energy, a[CAST(floor(3 * len(a) / 4) AS BIGINT) + 1] AS ancillary,
         balanced, conservative, n_resources
  FROM g
)
SELECT 0.4 * coalesce(energy, 0) + 0.3 * coalesce(ancillary, 0) + 0.25 * coalesce(balanced, 0)
       + 0.05 * coalesce(conservative, 0) AS index, energy, ancillary, balanced, conservative, n_resources
FROM s
