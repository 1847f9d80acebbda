-- uses: daily_ledger, storage_master_list
-- Each battery's streams scaled to a full year from its ledger days, and revenue per MW-year.
WITH g AS (
  SELECT resource_name, count(*) AS days, sum(energy) AS e, sum(dam_energy) AS d, sum(rt_energy) AS r,
         sum(regup + regdown + rrs + ecrs + nonspin) AS a, sum(total) AS t
  FROM daily_ledger GROUP BY 1
)
SELECT resource_name, days, e * 365 / days AS energy_annual, d * 365 / days AS dam_energy_annual,
       r * 365 / days AS rt_energy_annual, a * 365 / days AS ancillary_annual, t * 365 / days AS total_annual,
       m.max_capacity_mw AS capacity_mw,
       CASE WHEN m.max_capacity_mw = 0 THEN 0.0 ELSE (t * 365 / days) / m.max_capacity_mw END AS revenue_per_mw_year
FROM g LEFT JOIN storage_master_list m USING (resource_name)
