-- uses: as_awards_long
-- Reserve revenue with one clearing price per hour and service: the hour's first disclosure row.
WITH h AS (
  SELECT CAST(try_strptime(trim(delivery_date), '%m/%d/%Y') AS DATE) AS delivery_date,
         TRY_CAST(hour_ending AS INTEGER) AS hour_ending,
         coalesce(upper(trim(repeated_hour_flag)), 'N') AS repeated_hour_flag,
         arg_min(struct_pack(REGUP := regup_mcpc, REGDOWN := regdown_mcpc, RRS := rrs_mcpc, ECRS := ecrs_mcpc, NONSPIN := nonspin_mcpc),
                 struct_pack(f := source_file, r := resource_name)) AS p
  FROM dam_awards GROUP BY 1, 2, 3
), l AS (
  UNPIVOT (SELECT h.* EXCLUDE (p), p.* FROM h) ON REGUP, REGDOWN, RRS, ECRS, NONSPIN INTO NAME service VALUE hour_mcpc
)
SELECT a.resource_name, a.delivery_date, a.service,
       coalesce(sum(a.award_mw * l.hour_mcpc), 0.0) AS revenue, sum(a.award_mw) AS award_mwh
FROM as_awards_long a
LEFT JOIN l ON l.delivery_date = a.delivery_date AND l.hour_ending = a.hour_ending
           AND l.repeated_hour_flag = a.repeated_hour_flag AND l.service = a.service
GROUP BY 1, 2, 3
