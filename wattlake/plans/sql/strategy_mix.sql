-- uses: annualized_breakdown
-- Batteries counted by operating strategy from the energy share of annualized revenue.
SELECT strategy, count(*) AS n_resources FROM (
  SELECT CASE WHEN s > 0.7 THEN 'energy' WHEN s < 0.3 THEN 'ancillary' ELSE 'balanced' END AS strategy
  FROM (SELECT CASE WHEN total_annual = 0 THEN 0.0 ELSE energy_annual / total_annual END AS s
        FROM annualized_breakdown)
) GROUP BY strategy
