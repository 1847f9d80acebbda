-- Day-ahead energy revenue per battery and day: charging cost, discharging sales and net.
WITH s AS (
  SELECT trim(resource_name) AS resource_name,
         CAST(try_strptime(trim(delivery_date), '%m/%d/%Y') AS DATE) AS delivery_date,
         awarded_quantity AS q, awarded_quantity * energy_settlement_point_price AS v
  FROM dam_awards WHERE resource_type = 'PWRSTR'
)
SELECT resource_name, delivery_date,
       coalesce(sum(CASE WHEN q < 0 THEN v END), 0.0) AS charging_revenue,
       coalesce(sum(CASE WHEN q > 0 THEN v END), 0.0) AS discharging_revenue,
       coalesce(sum(CASE WHEN q < 0 THEN v END), 0.0) + coalesce(sum(CASE WHEN q > 0 THEN v END), 0.0) AS net_revenue
FROM s GROUP BY resource_name, delivery_date
