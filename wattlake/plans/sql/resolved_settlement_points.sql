-- uses: storage_master_list
-- Each master-list battery's settlement point: its override if any, else the master point.
SELECT m.resource_name,
       coalesce(o.settlement_point, m.settlement_point) AS settlement_point,
       CASE WHEN o.settlement_point IS NOT NULL THEN 'override' ELSE 'master' END AS source
FROM storage_master_list m
LEFT JOIN (SELECT trim(resource_name) AS resource_name, max(settlement_point) AS settlement_point
           FROM point_overrides GROUP BY 1) o USING (resource_name)
