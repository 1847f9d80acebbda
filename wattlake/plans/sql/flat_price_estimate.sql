-- uses: resolved_settlement_points, consolidate_rt_prices
-- Real-time revenue estimate per battery and year at one mean price per point and year ($50 without one).
WITH runs AS (
  SELECT DISTINCT ON (sced_timestamp, repeated_hour_flag, resource_name)
         trim(resource_name) AS resource_name, sced_timestamp, base_point
  FROM sced_dispatch WHERE resource_type = 'PWRSTR'
), n AS (
  SELECT r.resource_name, p.settlement_point, CAST(year(r.sced_timestamp) AS INTEGER) AS year,
         sum(r.base_point * 5.0 / 60) AS net_mwh
  FROM runs r JOIN resolved_settlement_points p USING (resource_name) WHERE r.base_point IS NOT NULL GROUP BY 1, 2, 3
), m AS (SELECT settlement_point, CAST(year(delivery_date) AS INTEGER) AS year, avg(price) AS mp
         FROM consolidate_rt_prices WHERE price IS NOT NULL GROUP BY 1, 2)
SELECT n.resource_name, n.year, n.net_mwh, coalesce(m.mp, 50.0) AS point_price,
       n.net_mwh * coalesce(m.mp, 50.0) AS estimate, m.mp IS NULL AS used_default
FROM n LEFT JOIN m ON m.settlement_point = n.settlement_point AND m.year = n.year
