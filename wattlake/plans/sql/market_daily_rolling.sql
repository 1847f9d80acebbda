-- uses: daily_ledger
-- Fleet revenue per day with a trailing 30-row mean.
SELECT date, fleet_total, n_resources,
       avg(fleet_total) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM (SELECT date, sum(total) AS fleet_total, count(*) AS n_resources FROM daily_ledger GROUP BY date)
