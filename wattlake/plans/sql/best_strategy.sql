-- uses: consolidate_dam_prices, consolidate_rt_prices, unit_point_map, daily_price_bands, tbx_daily
-- The best of the three arbitrage strategies per unit and day.
SELECT unit_name, date,
       CASE WHEN blended_revenue = greatest(da_revenue, rt_revenue, blended_revenue) THEN 'Blended'
            WHEN rt_revenue = greatest(da_revenue, rt_revenue, blended_revenue) THEN 'RealTime'
            ELSE 'DayAhead' END AS strategy,
       greatest(da_revenue, rt_revenue, blended_revenue) AS best_revenue,
       greatest(da_spread, rt_spread) AS best_spread
FROM tbx_daily
