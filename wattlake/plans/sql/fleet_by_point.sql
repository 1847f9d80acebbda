-- uses: resolved_settlement_points, storage_master_list, consolidate_rt_prices
-- Batteries at each settlement point, their power and the real-time prices there.
WITH at_point AS (
  SELECT p.settlement_point, string_agg(p.resource_name, ', ' ORDER BY p.resource_name) AS resources,
         count(*) AS n_resources, sum(m.max_capacity_mw) AS capacity_mw
  FROM resolved_settlement_points p JOIN storage_master_list m USING (resource_name) GROUP BY 1
), prices AS (
  SELECT settlement_point, avg(price) AS mean_price, min(price) AS lowest_price, max(price) AS highest_price
  FROM consolidate_rt_prices GROUP BY 1
)
SELECT * FROM at_point LEFT JOIN prices USING (settlement_point)
