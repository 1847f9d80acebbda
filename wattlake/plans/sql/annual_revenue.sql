-- uses: daily_ledger, storage_master_list
-- Per battery and year: stream sums, active days and months, $/MW, $/MWh and stream shares.
WITH g AS (
  SELECT resource_name, CAST(year(date) AS INTEGER) AS year, sum(dam_energy) AS dam_energy,
         sum(rt_energy) AS rt_energy, sum(regup + regdown + rrs + ecrs + nonspin) AS ancillary,
         sum(total) AS total, sum(energy) AS energy, count(*) AS active_days,
         count(DISTINCT month(date)) AS active_months
  FROM daily_ledger GROUP BY 1, 2
)
SELECT g.resource_name, year, dam_energy, rt_energy, ancillary, total, active_days, active_months,
       m.max_capacity_mw AS capacity_mw,
       CASE WHEN m.max_capacity_mw = 0 THEN 0.0 ELSE total / m.max_capacity_mw END AS revenue_per_mw,
       CASE WHEN m.max_capacity_mw = 0 THEN 0.0 ELSE total / (m.max_capacity_mw * 2) END AS revenue_per_mwh,
       CASE WHEN total = 0 THEN 0.0 ELSE 100 * energy / total END AS energy_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE 100 * ancillary / total END AS ancillary_pct
FROM g LEFT JOIN storage_master_list m USING (resource_name)
