-- uses: annualized_breakdown, daily_ledger
-- 10% trimmed mean of revenue per MW-year crediting 5% per operating year.
WITH c AS (SELECT trim(resource_name) AS resource_name, min(commissioning_date) AS cd FROM battery_specs
           WHERE commissioning_date IS NOT NULL GROUP BY 1),
     a AS (SELECT a.revenue_per_mw_year * (1 + 0.05 * greatest(0, date_diff('day', c.cd, (SELECT max(date) FROM daily_ledger))) / 365.25) AS v
           FROM annualized_breakdown a JOIN c USING (resource_name) WHERE a.revenue_per_mw_year IS NOT NULL),
     r AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i, count(*) OVER () AS n FROM a)
SELECT (SELECT avg(v) FROM r WHERE i >= floor(0.1 * n) AND i < n - floor(0.1 * n)) AS index, (SELECT count(*) FROM a) AS n
