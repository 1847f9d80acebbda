-- uses: annualized_breakdown, monthly_revenue
-- MW-weighted fleet index discounting batteries with volatile monthly revenue.
WITH s AS (SELECT resource_name, avg(total) AS m, coalesce(stddev_samp(total), 0.0) AS s
           FROM monthly_revenue GROUP BY 1),
     a AS (SELECT a.capacity_mw, a.revenue_per_mw_year / CASE WHEN s.m = 0 THEN 1.0 ELSE 1 + s.s / s.m END AS adj
           FROM annualized_breakdown a JOIN s USING (resource_name) WHERE a.capacity_mw > 0)
SELECT coalesce(sum(adj * capacity_mw) / sum(capacity_mw), 0.0) AS index, count(*) AS n FROM a
