-- uses: annualized_breakdown, priced_dispatch, as_revenue
-- Mean dispatch per clock hour and mean award per reserve service of each battery, as shares of its power.
WITH fleet AS (SELECT resource_name, capacity_mw, days FROM annualized_breakdown WHERE capacity_mw > 0),
hours AS (
  SELECT resource_name, hour(sced_timestamp) AS h, avg(base_point) AS mw FROM priced_dispatch GROUP BY ALL
), awards AS (
  SELECT resource_name, service, sum(award_mwh) AS mwh FROM as_revenue GROUP BY ALL
)
SELECT f.resource_name, printf('hour %02d', r.h) AS pattern, coalesce(x.mw / f.capacity_mw, 0) AS share_of_power
FROM fleet f CROSS JOIN (SELECT unnest(range(24)) AS h) r LEFT JOIN hours x ON x.resource_name = f.resource_name AND x.h = r.h
UNION ALL
SELECT f.resource_name, s.service, coalesce(a.mwh / (f.capacity_mw * 24 * f.days), 0)
FROM fleet f CROSS JOIN (SELECT unnest(['REGUP', 'REGDOWN', 'RRS', 'ECRS', 'NONSPIN']) AS service) s
LEFT JOIN awards a ON a.resource_name = f.resource_name AND a.service = s.service
