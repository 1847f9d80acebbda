-- uses: annualized_breakdown
-- Fleet revenue index weighting revenue per MW-year by MW.
SELECT coalesce(sum(revenue_per_mw_year * capacity_mw) / sum(capacity_mw), 0.0) AS index, count(*) AS n,
       coalesce(sum(capacity_mw), 0.0) AS total_mw
FROM annualized_breakdown WHERE capacity_mw > 0
