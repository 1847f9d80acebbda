-- Real-time price keys that occur more than once in the raw reports.
SELECT settlement_point_name AS settlement_point, delivery_date, delivery_hour, delivery_interval,
       coalesce(upper(trim(dst_flag)), 'N') AS dst_flag, count(*) AS n_rows,
       count(DISTINCT settlement_point_price) AS n_prices
FROM rt_prices GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
