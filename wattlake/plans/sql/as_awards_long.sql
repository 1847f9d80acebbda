-- Battery reserve awards, one row per resource, hour and service.
WITH s AS (
  SELECT trim(resource_name) AS resource_name,
         CAST(try_strptime(trim(delivery_date), '%m/%d/%Y') AS DATE) AS delivery_date,
         TRY_CAST(hour_ending AS INTEGER) AS hour_ending,
         coalesce(upper(trim(repeated_hour_flag)), 'N') AS repeated_hour_flag,
         regup_awarded, regup_mcpc, regdown_awarded, regdown_mcpc,
         CASE WHEN rrspfr_awarded IS NOT NULL OR rrsffr_awarded IS NOT NULL OR rrsufr_awarded IS NOT NULL
              THEN coalesce(rrspfr_awarded, 0) + coalesce(rrsffr_awarded, 0) + coalesce(rrsufr_awarded, 0)
              ELSE rrs_awarded END AS rrs_awarded, rrs_mcpc,
         ecrssd_awarded, ecrs_mcpc, nonspin_awarded, nonspin_mcpc
  FROM dam_awards WHERE resource_type = 'PWRSTR'
)
SELECT resource_name, delivery_date, hour_ending, repeated_hour_flag, service, award_mw, mcpc FROM (
  SELECT *, 'REGUP' AS service, regup_awarded AS award_mw, regup_mcpc AS mcpc FROM s
  UNION ALL SELECT *, 'REGDOWN', regdown_awarded, regdown_mcpc FROM s
  UNION ALL SELECT *, 'RRS', rrs_awarded, rrs_mcpc FROM s
  UNION ALL SELECT *, 'ECRS', ecrssd_awarded, ecrs_mcpc FROM s
  UNION ALL SELECT *, 'NONSPIN', nonspin_awarded, nonspin_mcpc FROM s
) WHERE award_mw IS NOT NULL
