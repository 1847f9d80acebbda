-- uses: energy_share_stats
-- Direction of the fleet's mean energy share since 2022.
WITH s AS (SELECT * FROM energy_share_stats WHERE year >= 2022),
     b AS (SELECT min(year) AS fy, max(year) AS ly, count(*) AS n FROM s)
SELECT b.fy AS first_year, b.ly AS last_year, l.mean_energy_pct - f.mean_energy_pct AS change,
       CASE WHEN l.mean_energy_pct - f.mean_energy_pct > 0 THEN 'increasing' ELSE 'decreasing' END AS trend
FROM b JOIN s f ON f.year = b.fy JOIN s l ON l.year = b.ly
WHERE b.n >= 2
