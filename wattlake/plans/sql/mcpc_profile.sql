-- Minimum, mean and maximum positive clearing price of each reserve service in the disclosures.
WITH l AS (
  SELECT 'REGUP' AS service, regup_mcpc AS p FROM dam_awards
  UNION ALL SELECT 'REGDOWN', regdown_mcpc FROM dam_awards
  UNION ALL SELECT 'RRS', rrs_mcpc FROM dam_awards
  UNION ALL SELECT 'ECRS', ecrs_mcpc FROM dam_awards
  UNION ALL SELECT 'NONSPIN', nonspin_mcpc FROM dam_awards
)
SELECT service, count(*) AS n, min(p) AS min_mcpc, avg(p) AS mean_mcpc, max(p) AS max_mcpc
FROM l WHERE p > 0 GROUP BY service
