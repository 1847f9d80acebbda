-- Battery master list: entities and point from each storage resource's latest day-ahead row.
WITH s AS (
  SELECT trim(resource_name) AS resource_name, qse, dme, settlement_point_name AS settlement_point,
         coalesce(hsl, 0.0) AS hsl, coalesce(lsl, 0.0) AS lsl,
         CAST(try_strptime(trim(delivery_date), '%m/%d/%Y') AS DATE) AS d,
         TRY_CAST(hour_ending AS INTEGER) AS he,
         CASE WHEN coalesce(upper(trim(repeated_hour_flag)), 'N') = 'Y' THEN 1 ELSE 0 END AS fl,
         source_file
  FROM dam_awards
  WHERE resource_type = 'PWRSTR' AND qse IS NOT NULL AND dme IS NOT NULL AND settlement_point_name IS NOT NULL
), latest AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY resource_name
                             ORDER BY d DESC NULLS LAST, he DESC NULLS LAST, fl DESC, source_file DESC,
                                      qse DESC, dme DESC, settlement_point DESC, hsl DESC) = 1
)
SELECT l.resource_name, l.qse, l.dme, l.settlement_point, a.max_capacity_mw, a.min_capacity_mw, a.n_rows
FROM latest l
JOIN (SELECT resource_name, max(hsl) AS max_capacity_mw, min(lsl) AS min_capacity_mw, count(*) AS n_rows
      FROM s GROUP BY resource_name) a USING (resource_name)
