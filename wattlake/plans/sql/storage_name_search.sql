-- Storage-looking names in resource, unit and scheduling-entity columns.
SELECT DISTINCT table_name, column_name, value FROM (
  SELECT 'dam_awards' AS table_name, 'resource_name' AS column_name, resource_name AS value FROM dam_awards
  UNION ALL SELECT 'dam_awards', 'qse', qse FROM dam_awards
  UNION ALL SELECT 'battery_specs', 'unit_name', unit_name FROM battery_specs
  UNION ALL SELECT 'battery_specs', 'resource_name', resource_name FROM battery_specs
) WHERE regexp_matches(lower(value), 'bess|battery|storage|esr')
