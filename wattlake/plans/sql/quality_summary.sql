-- uses: duplicate_keys, time_gaps, consolidate_rt_prices
-- One-row health report of the real-time price data.
SELECT (SELECT count(*) FROM rt_prices) AS raw_rows,
       (SELECT count(DISTINCT settlement_point_name) FROM rt_prices) AS distinct_points,
       (SELECT count(*) FROM duplicate_keys) AS duplicate_keys,
       (SELECT count(*) FROM time_gaps) AS gaps,
       (SELECT count(*) FROM consolidate_rt_prices) AS clean_rows,
       (SELECT count(*) FROM rt_prices WHERE settlement_point_price IS NULL) AS null_prices
