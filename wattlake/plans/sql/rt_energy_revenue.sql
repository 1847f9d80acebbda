-- uses: priced_dispatch
-- Real-time energy revenue per battery and day from 5-minute base points.
SELECT resource_name, CAST(sced_timestamp AS DATE) AS delivery_date,
       sum(base_point * (5.0 / 60) * price) AS rt_revenue,
       coalesce(sum(CASE WHEN base_point > 0 THEN base_point * (5.0 / 60) END), 0.0) AS discharged_mwh,
       coalesce(sum(CASE WHEN base_point < 0 THEN -base_point * (5.0 / 60) END), 0.0) AS charged_mwh,
       count(*) AS n_runs
FROM priced_dispatch WHERE base_point IS NOT NULL
GROUP BY 1, 2
