-- uses: annualized_breakdown
-- Median revenue per MW-year normalised to a two-hour duration.
WITH d AS (SELECT trim(resource_name) AS resource_name, max(duration_hours) AS dur FROM battery_specs
           WHERE duration_hours > 0 GROUP BY 1)
SELECT median(a.revenue_per_mw_year * sqrt(2 / d.dur)) AS index, count(a.revenue_per_mw_year) AS n
FROM annualized_breakdown a JOIN d USING (resource_name)
