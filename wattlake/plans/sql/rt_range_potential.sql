-- uses: storage_master_list, resolved_settlement_points, consolidate_rt_prices
-- Modelled real-time price-range value of each battery per day.
WITH b AS (SELECT p.resource_name, p.settlement_point, m.max_capacity_mw AS mw
           FROM resolved_settlement_points p JOIN storage_master_list m USING (resource_name)),
     d AS (SELECT settlement_point, delivery_date AS date, count(*) AS n, min(price) AS lo, max(price) AS hi
           FROM consolidate_rt_prices WHERE price IS NOT NULL GROUP BY 1, 2)
SELECT b.resource_name, d.date, d.n AS n_prices, b.mw * 0.5 * (hi - lo) * 0.9 AS value
FROM b JOIN d USING (settlement_point) WHERE n > 48 AND hi > 1.1 * lo
