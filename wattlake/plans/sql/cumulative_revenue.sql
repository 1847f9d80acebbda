-- uses: daily_ledger
-- Running totals of each battery by day.
SELECT resource_name, date,
       sum(total) OVER w AS cum_total, sum(energy) OVER w AS cum_energy,
       sum(regup + regdown + rrs + ecrs + nonspin) OVER w AS cum_ancillary
FROM daily_ledger
WINDOW w AS (PARTITION BY resource_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
