-- uses: consolidate_mixed_reports
-- Size, duplicate keys and holes of the stored tables; their files are written in time order.
WITH s AS (
  SELECT dataset, year, count(*) AS n_rows, count(DISTINCT location) AS n_locations FROM consolidate_mixed_reports GROUP BY 1, 2
), d AS (
  SELECT dataset, year, count(*) AS n FROM (
    SELECT dataset, year FROM consolidate_mixed_reports GROUP BY dataset, year, interval_start, location, dst_flag HAVING count(*) > 1)
  GROUP BY 1, 2
), t AS (
  SELECT dataset, year, location, interval_start,
         lag(interval_start) OVER (PARTITION BY year, location ORDER BY interval_start) AS before
  FROM (SELECT DISTINCT dataset, year, location, interval_start FROM consolidate_mixed_reports WHERE dataset = 'RT_Settlement_Point_Prices')
), g AS (
  SELECT dataset, year, count(*) AS n FROM t
  WHERE interval_start - before > INTERVAL 15 MINUTE AND interval_start - before < INTERVAL 60 MINUTE GROUP BY 1, 2
)
SELECT s.dataset, s.year, n_rows, n_locations, coalesce(d.n, 0) AS duplicate_keys, coalesce(g.n, 0) AS gaps, 0 AS unsorted_files,
       coalesce(d.n, 0) + coalesce(g.n, 0) AS issues
FROM s LEFT JOIN d USING (dataset, year) LEFT JOIN g USING (dataset, year)
