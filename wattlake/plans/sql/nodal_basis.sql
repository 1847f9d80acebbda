-- uses: consolidate_rt_prices
-- Per point: mean and volatility of its real-time price minus the hub price, and their correlation.
WITH px AS (SELECT * FROM consolidate_rt_prices WHERE price IS NOT NULL),
     j AS (SELECT p.settlement_point, p.price AS x, h.price AS y
           FROM px p JOIN px h ON h.settlement_point = 'HB_HUBAVG' AND h.delivery_date = p.delivery_date
             AND h.delivery_hour = p.delivery_hour AND h.delivery_interval = p.delivery_interval
             AND h.dst_flag = p.dst_flag
           WHERE p.settlement_point <> 'HB_HUBAVG')
SELECT settlement_point, count(*) AS n, avg(x - y) AS mean_basis, stddev_samp(x - y) AS sd_basis,
       CASE WHEN stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL ELSE corr(x, y) END AS correlation
FROM j GROUP BY settlement_point HAVING count(*) >= 2
