-- uses: storage_master_list, daily_ledger
-- Top batteries by MW, by disclosure appearances and by all-time revenue.
SELECT list, CAST(rank AS INTEGER) AS rank, resource_name, value FROM (
  SELECT 'capacity' AS list, row_number() OVER (ORDER BY max_capacity_mw DESC, resource_name) AS rank,
         resource_name, max_capacity_mw AS value FROM storage_master_list
  UNION ALL
  SELECT 'appearances', row_number() OVER (ORDER BY n_rows DESC, resource_name), resource_name,
         CAST(n_rows AS DOUBLE) FROM storage_master_list
  UNION ALL
  SELECT 'revenue', row_number() OVER (ORDER BY t DESC, resource_name), resource_name, t
  FROM (SELECT resource_name, sum(total) AS t FROM daily_ledger GROUP BY 1)
) WHERE (list = 'capacity' AND rank <= 20) OR (list <> 'capacity' AND rank <= 10)
