-- uses: daily_ledger
-- Per calendar month fleet revenue sums and mean per battery-day.
SELECT strftime(date, '%Y-%m') AS month, sum(total) AS total_sum, avg(total) AS mean_daily_total,
       sum(energy) AS energy_sum, sum(regup + regdown + rrs + ecrs + nonspin) AS ancillary_sum, count(*) AS n_rows
FROM daily_ledger GROUP BY 1
