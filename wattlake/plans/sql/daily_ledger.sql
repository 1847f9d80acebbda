-- uses: dam_energy_revenue, rt_energy_revenue, as_revenue
-- Gross daily revenue ledger of every battery.
WITH u AS (
  SELECT resource_name, delivery_date AS date, net_revenue AS dam_energy, 0.0 AS rt_energy,
         0.0 AS regup, 0.0 AS regdown, 0.0 AS rrs, 0.0 AS ecrs, 0.0 AS nonspin FROM dam_energy_revenue
  UNION ALL
  SELECT resource_name, delivery_date, 0.0, rt_revenue, 0.0, 0.0, 0.0, 0.0, 0.0 FROM rt_energy_revenue
  UNION ALL
  SELECT resource_name, delivery_date, 0.0, 0.0,
         CASE WHEN service = 'REGUP' THEN revenue ELSE 0.0 END,
         CASE WHEN service = 'REGDOWN' THEN revenue ELSE 0.0 END,
         CASE WHEN service = 'RRS' THEN revenue ELSE 0.0 END,
         CASE WHEN service = 'ECRS' THEN revenue ELSE 0.0 END,
         CASE WHEN service = 'NONSPIN' THEN revenue ELSE 0.0 END FROM as_revenue
), g AS (
  SELECT resource_name, date, sum(dam_energy) AS dam_energy, sum(rt_energy) AS rt_energy, sum(regup) AS regup,
         sum(regdown) AS regdown, sum(rrs) AS rrs, sum(ecrs) AS ecrs, sum(nonspin) AS nonspin
  FROM u GROUP BY resource_name, date
)
SELECT resource_name, date, dam_energy, rt_energy, dam_energy + rt_energy AS energy,
       regup, regdown, rrs, ecrs, nonspin,
       dam_energy + rt_energy + regup + regdown + rrs + ecrs + nonspin AS total
FROM g
