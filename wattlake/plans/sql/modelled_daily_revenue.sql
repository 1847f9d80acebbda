-- uses: storage_master_list, resolved_settlement_points, consolidate_dam_prices, dam_arbitrage_potential, rt_range_potential
-- Modelled daily revenue per battery on every calendar day of the day-ahead price period.
WITH b AS (SELECT p.resource_name, m.max_capacity_mw AS mw
           FROM resolved_settlement_points p JOIN storage_master_list m USING (resource_name)),
     days AS (SELECT CAST(unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY)) AS DATE) AS date
              FROM consolidate_dam_prices),
     g AS (
  SELECT b.resource_name, days.date,
         coalesce(d.value, 0.0) + coalesce(r.value, 0.0) AS energy, b.mw * 0.1 * 5 AS regup, b.mw * 0.1 * 3 AS regdown
  FROM b CROSS JOIN days
  LEFT JOIN dam_arbitrage_potential d ON d.resource_name = b.resource_name AND d.date = days.date
  LEFT JOIN rt_range_potential r ON r.resource_name = b.resource_name AND r.date = days.date
)
SELECT resource_name, date, energy, regup, regdown, energy + regup + regdown AS total,
       CAST(CASE WHEN energy > 0 THEN 1 ELSE 0 END AS INTEGER) AS cycles
FROM g WHERE energy + regup + regdown <> 0
