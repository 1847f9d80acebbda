-- Each battery unit's settlement point, with power and duration where both are known.
SELECT b.unit_name, b.resource_name,
       coalesce(o.settlement_point, b.resource_node) AS settlement_point,
       CASE WHEN b.capacity_mw IS NOT NULL AND b.duration_hours IS NOT NULL THEN b.capacity_mw END AS capacity_mw,
       CASE WHEN b.capacity_mw IS NOT NULL AND b.duration_hours IS NOT NULL THEN b.duration_hours END AS duration_hours,
       b.capacity_mw * b.duration_hours AS energy_mwh
FROM battery_specs b
LEFT JOIN (SELECT trim(resource_name) AS resource_name, max(settlement_point) AS settlement_point
           FROM point_overrides GROUP BY 1) o ON trim(b.resource_name) = o.resource_name
