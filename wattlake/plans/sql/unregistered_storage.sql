-- uses: storage_master_list
-- Dispatched storage resources that the master list lacks.
SELECT trim(resource_name) AS resource_name, count(DISTINCT (sced_timestamp, coalesce(repeated_hour_flag, '')))  AS n_runs,
       min(sced_timestamp) AS first_run, max(sced_timestamp) AS last_run, max(hsl) AS max_capacity_mw
FROM sced_dispatch
WHERE resource_type = 'PWRSTR' AND trim(resource_name) NOT IN (SELECT resource_name FROM storage_master_list)
GROUP BY 1
