-- uses: consolidate_dam_prices, consolidate_rt_prices, unit_point_map, daily_price_bands, tbx_daily, best_strategy
-- Best-strategy revenue per unit over the price period and its mean per calendar day.
WITH period AS (
  SELECT date_diff('day', min(d), max(d)) + 1 AS days FROM (
    SELECT delivery_date AS d FROM consolidate_dam_prices WHERE price IS NOT NULL
    UNION ALL SELECT delivery_date FROM consolidate_rt_prices WHERE price IS NOT NULL)
), g AS (SELECT unit_name, sum(best_revenue) AS total_revenue, count(*) AS n_days FROM best_strategy GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, unit_name) AS INTEGER) AS rank, unit_name, total_revenue,
       total_revenue / (SELECT days FROM period) AS mean_daily, n_days
FROM g
