-- Storage disclosure rows per resource status and per resource.
SELECT 'status' AS grouping, coalesce(resource_status, 'UNKNOWN') AS name, count(*) AS n_rows
FROM dam_awards WHERE resource_type = 'PWRSTR' GROUP BY 2
UNION ALL
SELECT 'resource', trim(resource_name), count(*) FROM dam_awards WHERE resource_type = 'PWRSTR' GROUP BY 2
