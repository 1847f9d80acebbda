-- uses: storage_master_list, resolved_settlement_points, consolidate_dam_prices
-- Modelled two-hour day-ahead arbitrage value of each battery per day.
WITH b AS (SELECT p.resource_name, p.settlement_point, m.max_capacity_mw AS mw
           FROM resolved_settlement_points p JOIN storage_master_list m USING (resource_name)),
     d AS (SELECT settlement_point, delivery_date AS date, list_sort(list(price)) AS v, count(*) AS n
           FROM consolidate_dam_prices WHERE price IS NOT NULL GROUP BY 1, 2)
SELECT b.resource_name, d.date, d.n AS n_prices,
       b.mw * 2 * (0.95 * (v[n] + v[n - 1]) / 2 - ((v[1] + v[2]) / 2) / 0.95) AS value
FROM b JOIN d USING (settlement_point) WHERE n >= 4
