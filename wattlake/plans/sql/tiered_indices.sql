-- uses: daily_ledger, storage_master_list, annualized_breakdown
-- Daily all-fleet (MW weights capped at 200), top-25 score-weighted and top-10 plain revenue-per-MW indices.
WITH b AS (SELECT * FROM annualized_breakdown WHERE capacity_mw > 0),
s AS (
  SELECT resource_name, capacity_mw,
         row_number() OVER (ORDER BY revenue_per_mw_year DESC NULLS LAST, resource_name) AS rk,
         greatest(0.1, coalesce((revenue_per_mw_year - min(revenue_per_mw_year) OVER ())
                                / nullif(max(revenue_per_mw_year) OVER () - min(revenue_per_mw_year) OVER (), 0),
                                1.0)) AS score
  FROM b
), d AS (
  SELECT l.date, l.total / s.capacity_mw AS rpm, least(s.capacity_mw, 200.0) AS wcap, s.rk, s.score
  FROM daily_ledger l JOIN s USING (resource_name)
), g AS (
  SELECT date, count(*) AS n_resources,
         CASE WHEN sum(wcap) = 0 THEN 0.0 ELSE sum(rpm * wcap) / sum(wcap) END AS fleet_index,
         CASE WHEN sum(score) FILTER (WHERE rk <= 25) = 0 THEN 0.0
              ELSE sum(rpm * score) FILTER (WHERE rk <= 25) / sum(score) FILTER (WHERE rk <= 25) END AS top25_index,
         avg(rpm) FILTER (WHERE rk <= 10) AS top10_index
  FROM d GROUP BY date
)
SELECT date, n_resources, fleet_index, top25_index, top10_index,
       top25_index / nullif(fleet_index, 0) AS top25_ratio, top10_index / nullif(fleet_index, 0) AS top10_ratio,
       fleet_index - lag(fleet_index) OVER (ORDER BY date) AS fleet_change,
       top25_index - lag(top25_index) OVER (ORDER BY date) AS top25_change,
       top10_index - lag(top10_index) OVER (ORDER BY date) AS top10_change
FROM g
