-- uses: daily_ledger
-- Resource-by-month revenue grid of the top 20 batteries, zero-filled.
WITH top AS (
  SELECT resource_name, CAST(row_number() OVER (ORDER BY t DESC, resource_name) AS INTEGER) AS rank
  FROM (SELECT resource_name, sum(total) AS t FROM daily_ledger GROUP BY 1)
  QUALIFY rank <= 20
), months AS (SELECT DISTINCT strftime(date, '%Y-%m') AS month FROM daily_ledger),
  cells AS (SELECT resource_name, strftime(date, '%Y-%m') AS month, sum(total) AS total FROM daily_ledger GROUP BY 1, 2)
SELECT t.resource_name, t.rank, m.month, coalesce(c.total, 0.0) AS total
FROM top t CROSS JOIN months m LEFT JOIN cells c ON c.resource_name = t.resource_name AND c.month = m.month
