-- Per year, batteries' reserve value at the year's mean positive clearing price and its share.
WITH d AS (
  SELECT *, year(CAST(try_strptime(trim(delivery_date), '%m/%d/%Y') AS DATE)) AS year FROM dam_awards
), m AS (
  SELECT year, avg(regup_mcpc) FILTER (WHERE regup_mcpc > 0) AS mu, avg(regdown_mcpc) FILTER (WHERE regdown_mcpc > 0) AS md,
         avg(rrs_mcpc) FILTER (WHERE rrs_mcpc > 0) AS mr, avg(ecrs_mcpc) FILTER (WHERE ecrs_mcpc > 0) AS me,
         avg(nonspin_mcpc) FILTER (WHERE nonspin_mcpc > 0) AS mn
  FROM d GROUP BY year
), s AS (
  SELECT year, coalesce(sum(regup_awarded), 0) AS au, coalesce(sum(regdown_awarded), 0) AS ad,
         coalesce(sum(rrspfr_awarded), 0) AS ar, coalesce(sum(ecrssd_awarded), 0) AS ae,
         coalesce(sum(nonspin_awarded), 0) AS an,
         coalesce(sum(awarded_quantity * energy_settlement_point_price), 0) AS energy_value
  FROM d WHERE resource_type = 'PWRSTR' GROUP BY year
), v AS (
  SELECT m.year, coalesce(au * mu, 0) + coalesce(ad * md, 0) + coalesce(ar * mr, 0) + coalesce(ae * me, 0)
           + coalesce(an * mn, 0) AS ancillary_value, coalesce(energy_value, 0.0) AS energy_value
  FROM m LEFT JOIN s USING (year)
)
SELECT CAST(year AS INTEGER) AS year, ancillary_value, energy_value,
       CASE WHEN ancillary_value + energy_value = 0 THEN 0.0
            ELSE ancillary_value / (ancillary_value + energy_value) END AS as_share
FROM v
