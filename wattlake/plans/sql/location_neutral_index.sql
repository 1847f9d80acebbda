-- uses: annualized_breakdown, resolved_settlement_points, consolidate_rt_prices
-- Interquartile mean of revenue per MW-year divided by the node-to-hub price ratio.
WITH m AS (SELECT settlement_point, avg(price) AS mp FROM consolidate_rt_prices WHERE price IS NOT NULL GROUP BY 1),
     a AS (SELECT a.revenue_per_mw_year / (n.mp / h.mp) AS v
           FROM annualized_breakdown a JOIN resolved_settlement_points p USING (resource_name)
           JOIN m n ON n.settlement_point = p.settlement_point
           CROSS JOIN (SELECT mp FROM m WHERE settlement_point = 'HB_HUBAVG') h
           WHERE n.mp / h.mp > 0 AND a.revenue_per_mw_year IS NOT NULL),
     r AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i, count(*) OVER () AS n FROM a)
SELECT (SELECT avg(v) FROM r WHERE i >= floor(n / 4) AND i < ceil(3 * n / 4)) AS index, (SELECT count(*) FROM a) AS n
