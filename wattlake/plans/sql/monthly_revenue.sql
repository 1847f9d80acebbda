-- uses: daily_ledger
-- Monthly revenue per battery by stream with its active days.
SELECT resource_name, CAST(date_trunc('month', date) AS DATE) AS month, sum(dam_energy) AS dam_energy,
       sum(rt_energy) AS rt_energy, sum(energy) AS energy, sum(regup + regdown + rrs + ecrs + nonspin) AS ancillary,
       sum(total) AS total, count(*) AS active_days
FROM daily_ledger GROUP BY 1, 2
