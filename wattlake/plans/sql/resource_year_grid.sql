-- uses: storage_master_list, daily_ledger
-- Every master-list battery against every ledger year, zero-filled.
WITH years AS (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year FROM daily_ledger),
     g AS (SELECT resource_name, CAST(year(date) AS INTEGER) AS year, sum(total) AS total, count(*) AS n
           FROM daily_ledger GROUP BY 1, 2)
SELECT m.resource_name, y.year, coalesce(g.total, 0.0) AS total, coalesce(g.n, 0) AS active_days
FROM storage_master_list m CROSS JOIN years y LEFT JOIN g ON g.resource_name = m.resource_name AND g.year = y.year
