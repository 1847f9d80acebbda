-- uses: storage_master_list, resolved_settlement_points, consolidate_dam_prices
-- Modelled yearly revenue per battery from profitable day-ahead arbitrage days plus assumed reserves.
WITH b AS (SELECT p.resource_name, p.settlement_point, m.max_capacity_mw AS mw
           FROM resolved_settlement_points p JOIN storage_master_list m USING (resource_name)),
     d AS (SELECT settlement_point, delivery_date AS date, list_sort(list(price)) AS v, count(*) AS n
           FROM consolidate_dam_prices WHERE price IS NOT NULL GROUP BY 1, 2),
     v AS (SELECT b.resource_name, b.mw, d.date,
                  b.mw * 2 * (0.95 * (v[n] + v[n - 1]) / 2 - ((v[1] + v[2]) / 2) / 0.95) AS value
           FROM b JOIN d USING (settlement_point) WHERE n >= 20),
     g AS (SELECT resource_name, CAST(year(date) AS INTEGER) AS year, max(mw) AS mw, sum(value) AS energy,
                  count(*) AS cycles FROM v WHERE value > 0 GROUP BY 1, 2)
SELECT resource_name, year, energy, mw * 0.2 * 10 * 8760 AS ancillary, energy + mw * 0.2 * 10 * 8760 AS total,
       cycles, cycles / 365.0 AS capacity_factor,
       CASE WHEN mw = 0 THEN 0.0 ELSE (energy + mw * 0.2 * 10 * 8760) / mw END AS revenue_per_mw,
       CASE WHEN mw = 0 THEN 0.0 ELSE (energy + mw * 0.2 * 10 * 8760) / (mw * 2) END AS revenue_per_mwh
FROM g
