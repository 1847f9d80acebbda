-- uses: storage_master_list
-- Battery units matched to the master list by trimmed resource name.
SELECT b.unit_name, b.resource_name, m.resource_name IS NOT NULL AS registered, m.settlement_point AS master_point
FROM battery_specs b
LEFT JOIN storage_master_list m ON trim(b.resource_name) = m.resource_name
