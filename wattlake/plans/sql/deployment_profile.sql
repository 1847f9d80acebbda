-- How often and how much batteries carry each reserve service in 5-minute dispatch.
WITH s AS (
  SELECT DISTINCT ON (sced_timestamp, repeated_hour_flag, resource_name) *
  FROM sced_dispatch WHERE resource_type = 'PWRSTR'
), l AS (
  SELECT 'as_regup' AS service_column, as_regup AS v FROM s
  UNION ALL SELECT 'as_regdn', as_regdn FROM s
  UNION ALL SELECT 'as_rrs', as_rrs FROM s
  UNION ALL SELECT 'as_ecrs', as_ecrs FROM s
  UNION ALL SELECT 'as_nsrs', as_nsrs FROM s
)
SELECT service_column, count(*) FILTER (WHERE v > 0) AS n_positive, avg(v) FILTER (WHERE v > 0) AS mean_positive,
       count(*) FILTER (WHERE v <> 0) AS n_nonzero
FROM l GROUP BY service_column
