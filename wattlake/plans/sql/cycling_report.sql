-- uses: storage_master_list, monthly_revenue
-- Metered energy in and out, efficiency, full cycles and revenue per cycle of every battery and month.
WITH cur AS (
  SELECT resource_code, interval_time, interval_number, arg_max(interval_value, received_at) AS v
  FROM meter_readings GROUP BY 1, 2, 3
), g AS (
  SELECT resource_code AS resource_name, CAST(date_trunc('month', interval_time) AS DATE) AS month,
         count(DISTINCT CAST(interval_time AS DATE)) AS days, coalesce(sum(v) FILTER (WHERE v > 0), 0) AS discharged_mwh,
         coalesce(-sum(v) FILTER (WHERE v < 0), 0) AS charged_mwh
  FROM cur WHERE v IS NOT NULL GROUP BY 1, 2
), hours AS (
  SELECT trim(resource_name) AS resource_name, max(duration_hours) AS hours FROM battery_specs WHERE duration_hours > 0 GROUP BY 1
), c AS (
  SELECT g.*, g.discharged_mwh / nullif(m.max_capacity_mw * coalesce(h.hours, 2), 0) AS full_cycles, coalesce(r.total, 0) AS revenue
  FROM g JOIN storage_master_list m USING (resource_name) LEFT JOIN hours h USING (resource_name)
  LEFT JOIN monthly_revenue r USING (resource_name, month)
)
SELECT resource_name, month, days, discharged_mwh, charged_mwh, discharged_mwh / nullif(charged_mwh, 0) AS efficiency, full_cycles,
       full_cycles / days AS cycles_per_day, revenue, revenue / nullif(full_cycles, 0) AS revenue_per_cycle
FROM c
