-- uses: consolidate_as_prices
-- Wide hourly clearing prices of the nine day-ahead products.
SELECT delivery_date, hour_ending, dst_flag,
       max(CASE WHEN service = 'REGUP' THEN mcpc END) AS regup,
       max(CASE WHEN service = 'REGDN' THEN mcpc END) AS regdn,
       max(CASE WHEN service = 'RRSPFR' THEN mcpc END) AS rrspfr,
       max(CASE WHEN service = 'RRSUFR' THEN mcpc END) AS rrsufr,
       max(CASE WHEN service = 'RRSFFR' THEN mcpc END) AS rrsffr,
       max(CASE WHEN service = 'NSPIN' THEN mcpc END) AS nspin,
       max(CASE WHEN service = 'ECRS' THEN mcpc END) AS ecrs,
       max(CASE WHEN service = 'ECRSM' THEN mcpc END) AS ecrsm,
       max(CASE WHEN service = 'ECRSS' THEN mcpc END) AS ecrss
FROM consolidate_as_prices
GROUP BY delivery_date, hour_ending, dst_flag
