-- Count, mean and sum of positive day-ahead awards per battery and product, and for the fleet ('*').
WITH s AS (
  SELECT trim(resource_name) AS resource_name, awarded_quantity AS energy, regup_awarded AS regup,
         regdown_awarded AS regdown,
         CASE WHEN rrspfr_awarded IS NOT NULL OR rrsffr_awarded IS NOT NULL OR rrsufr_awarded IS NOT NULL
              THEN coalesce(rrspfr_awarded, 0) + coalesce(rrsffr_awarded, 0) + coalesce(rrsufr_awarded, 0)
              ELSE rrs_awarded END AS rrs,
         ecrssd_awarded AS ecrs, nonspin_awarded AS nonspin
  FROM dam_awards WHERE resource_type = 'PWRSTR'
), l AS (
  SELECT resource_name, 'ENERGY' AS product, energy AS mw FROM s
  UNION ALL SELECT resource_name, 'REGUP', regup FROM s
  UNION ALL SELECT resource_name, 'REGDOWN', regdown FROM s
  UNION ALL SELECT resource_name, 'RRS', rrs FROM s
  UNION ALL SELECT resource_name, 'ECRS', ecrs FROM s
  UNION ALL SELECT resource_name, 'NONSPIN', nonspin FROM s
), p AS (SELECT * FROM l WHERE mw > 0)
SELECT resource_name, product, count(*) AS n_positive, avg(mw) AS mean_mw, sum(mw) AS sum_mw FROM p GROUP BY 1, 2
UNION ALL
SELECT '*', product, count(*), avg(mw), sum(mw) FROM p GROUP BY 2
