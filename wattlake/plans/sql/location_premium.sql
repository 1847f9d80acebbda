-- uses: resolved_settlement_points, consolidate_rt_prices
-- Real-time revenue at each battery's node minus the same dispatch priced at HB_HUBAVG.
WITH runs AS (
  SELECT DISTINCT ON (sced_timestamp, repeated_hour_flag, resource_name)
         trim(resource_name) AS resource_name, sced_timestamp, repeated_hour_flag, base_point
  FROM sced_dispatch WHERE resource_type = 'PWRSTR'
), k AS (
  SELECT r.resource_name, r.base_point, p.settlement_point, CAST(r.sced_timestamp AS DATE) AS d,
         hour(r.sced_timestamp) + 1 AS h, minute(r.sced_timestamp) // 15 + 1 AS i,
         coalesce(upper(trim(r.repeated_hour_flag)), 'N') AS f
  FROM runs r JOIN resolved_settlement_points p USING (resource_name) WHERE r.base_point IS NOT NULL
), px AS (SELECT * FROM consolidate_rt_prices WHERE price IS NOT NULL),
  j AS (
  SELECT k.resource_name, k.base_point * 5.0 / 60 AS mwh, n.price AS np, hb.price AS hp FROM k
  JOIN px n ON n.settlement_point = k.settlement_point AND n.delivery_date = k.d AND n.delivery_hour = k.h
            AND n.delivery_interval = k.i AND n.dst_flag = k.f
  JOIN px hb ON hb.settlement_point = 'HB_HUBAVG' AND hb.delivery_date = k.d AND hb.delivery_hour = k.h
            AND hb.delivery_interval = k.i AND hb.dst_flag = k.f
)
SELECT resource_name, count(*) AS n_runs, sum(mwh * np) AS node_revenue, sum(mwh * hp) AS hub_revenue,
       sum(mwh * np) - sum(mwh * hp) AS premium
FROM j GROUP BY resource_name
