-- uses: portfolio_summary, market_index, performance_tiers, revenue_composition, strategy_mix, monthly_trends
-- Every number of the fleet reports in one long table.
SELECT 'portfolio_summary' AS section, 'fleet' AS item,
       unnest(['n_resources', 'total_mw', 'total_revenue', 'energy_share', 'ancillary_share', 'revenue_per_mw_year']) AS metric,
       unnest([CAST(n_resources AS DOUBLE), total_mw, total_revenue, energy_share, ancillary_share, revenue_per_mw_year]) AS value
FROM portfolio_summary
UNION ALL
SELECT 'market_index', 'fleet', unnest(['n', 'mean', 'median', 'p25', 'p75', 'p90']),
       unnest([CAST(n AS DOUBLE), mean, median, p25, p75, p90])
FROM market_index
UNION ALL
SELECT 'performance_tiers', resource_name, unnest(['revenue_per_mw_year', 'percentile_rank', 'gap_to_median_pct']),
       unnest([revenue_per_mw_year, percentile_rank, gap_to_median_pct])
FROM performance_tiers
UNION ALL
SELECT 'revenue_composition', stream, unnest(['revenue', 'share']), unnest([revenue, share]) FROM revenue_composition
UNION ALL
SELECT 'strategy_mix', strategy, 'n_resources', CAST(n_resources AS DOUBLE) FROM strategy_mix
UNION ALL
SELECT 'monthly_trends', month, unnest(['total_sum', 'mean_daily_total', 'energy_sum', 'ancillary_sum', 'n_rows']),
       unnest([total_sum, mean_daily_total, energy_sum, ancillary_sum, CAST(n_rows AS DOUBLE)])
FROM monthly_trends
