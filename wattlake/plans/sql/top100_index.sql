-- uses: annualized_breakdown, annual_revenue, daily_ledger, storage_master_list
-- Index of the 100 largest qualifying batteries adjusted for mean duration, overall and by duration class.
WITH months AS (
  SELECT resource_name, sum(active_months) AS months FROM annual_revenue GROUP BY 1
), avail AS (
  SELECT trim(resource_name) AS resource_name,
         count(*) FILTER (WHERE coalesce(resource_status, '') <> 'OUT') / count(*) AS availability
  FROM (SELECT DISTINCT ON (sced_timestamp, repeated_hour_flag, resource_name) * FROM sced_dispatch)
  WHERE resource_type = 'PWRSTR' GROUP BY 1
), spec AS (
  SELECT trim(resource_name) AS resource_name, max(CASE WHEN duration_hours > 0 THEN duration_hours END) AS dur
  FROM battery_specs WHERE resource_name IS NOT NULL GROUP BY 1
), q AS (
  SELECT b.resource_name, b.capacity_mw, b.revenue_per_mw_year, coalesce(s.dur, 2.0) AS d
  FROM annualized_breakdown b LEFT JOIN months m USING (resource_name) LEFT JOIN avail a USING (resource_name)
  LEFT JOIN spec s USING (resource_name)
  WHERE b.capacity_mw >= 10 AND coalesce(m.months, 0) >= 6
    AND coalesce(a.availability, 0.0) >= 0.8
), top AS (
  SELECT *, CASE WHEN d <= 1 THEN '<=1h' WHEN d <= 2 THEN '1-2h' ELSE '>2h' END AS cls FROM q
  QUALIFY row_number() OVER (ORDER BY capacity_mw DESC, resource_name) <= 100
), g AS (
  SELECT grp AS "group",
         CASE WHEN sum(capacity_mw) = 0 THEN 0.0 ELSE sum(revenue_per_mw_year * capacity_mw) / sum(capacity_mw) END AS cw,
         avg(d) AS mean_duration_hours, count(*) AS n, sum(capacity_mw) AS total_mw
  FROM (SELECT *, 'all' AS grp FROM top UNION ALL SELECT *, cls FROM top) GROUP BY grp
)
SELECT "group", cw * pow(2.0 / mean_duration_hours, 0.3) AS index, n, total_mw, mean_duration_hours FROM g
