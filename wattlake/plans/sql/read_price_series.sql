-- uses: consolidate_dam_prices, consolidate_rt_prices
-- Price series of HB_COASTAL and HB_HUBAVG in both markets, 2024-11-01 to 2024-11-30.
SELECT hour_start AS ts, dst_flag, settlement_point, 'DayAhead' AS market, price FROM consolidate_dam_prices
WHERE settlement_point IN ('HB_COASTAL', 'HB_HUBAVG') AND delivery_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
  AND price IS NOT NULL
UNION ALL
SELECT interval_start, dst_flag, settlement_point, 'RealTime15Min', price FROM consolidate_rt_prices
WHERE settlement_point IN ('HB_COASTAL', 'HB_HUBAVG') AND delivery_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
  AND price IS NOT NULL
