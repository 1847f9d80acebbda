-- uses: as_awards_long
-- Day-ahead reserve revenue per battery, day and service.
SELECT resource_name, delivery_date, service,
       coalesce(sum(award_mw * mcpc), 0.0) AS revenue, sum(award_mw) AS award_mwh
FROM as_awards_long
GROUP BY resource_name, delivery_date, service
