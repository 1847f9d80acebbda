-- uses: annualized_breakdown, daily_ledger
-- Indices of the 100 largest eligible batteries by duration, strategy and age.
WITH avail AS (
  SELECT trim(resource_name) AS resource_name, avg(CASE WHEN resource_status = 'OUT' THEN 0.0 ELSE 1.0 END) AS availability
  FROM (SELECT DISTINCT * FROM sced_dispatch) WHERE resource_type = 'PWRSTR' GROUP BY 1
), spec AS (
  SELECT trim(resource_name) AS resource_name, max(duration_hours) AS d, min(commissioning_date) AS since
  FROM battery_specs WHERE resource_name IS NOT NULL GROUP BY 1
), q AS (
  SELECT b.*, d, date_diff('month', since, (SELECT max(date) FROM daily_ledger))
           - CASE WHEN day((SELECT max(date) FROM daily_ledger)) < day(since) THEN 1 ELSE 0 END AS age
  FROM annualized_breakdown b JOIN spec USING (resource_name) JOIN avail USING (resource_name)
  WHERE capacity_mw >= 10 AND d >= 0.5 AND availability >= 0.8
), top AS (
  SELECT * FROM q WHERE age >= 6 QUALIFY row_number() OVER (ORDER BY capacity_mw DESC, resource_name) <= 100
), m AS (
  SELECT *, 'duration' AS category, CASE WHEN d < 1.5 THEN 'ST' WHEN d < 3 THEN 'MT' ELSE 'LT' END AS band FROM top
  UNION ALL
  SELECT *, 'strategy', CASE WHEN total_annual = 0 THEN 'HYB' WHEN energy_annual / total_annual > 0.7 THEN 'ARB'
                             WHEN ancillary_annual / total_annual > 0.7 THEN 'AS' ELSE 'HYB' END FROM top
  UNION ALL
  SELECT *, 'vintage', CASE WHEN age < 12 THEN 'NEW' WHEN age < 36 THEN 'EST' ELSE 'VET' END FROM top
)
SELECT category, band, sum(revenue_per_mw_year * capacity_mw) / sum(capacity_mw) * pow(2 / avg(d), 0.3) AS index, count(*) AS n
FROM m GROUP BY 1, 2
