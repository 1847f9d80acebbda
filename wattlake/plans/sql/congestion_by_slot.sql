-- uses: consolidate_sced_shadow_prices
-- Binding real-time constraints per year and quarter-hour of the day.
SELECT coalesce(TRY_CAST(nullif(regexp_extract(archive, '\.((?:19|20)\d{2})\d{4}\.', 1), '') AS INTEGER), year(sced_timestamp)) AS year,
       hour(sced_timestamp) + 1 AS hour_ending, hour(sced_timestamp) * 4 + minute(sced_timestamp) // 15 AS quarter_slot,
       count(*) AS n_runs, count(*) FILTER (WHERE shadow_price > 0) AS n_binding,
       count(DISTINCT constraint_id) FILTER (WHERE shadow_price > 0) AS n_constraints,
       avg(shadow_price) FILTER (WHERE shadow_price > 0) AS mean_shadow_price
FROM consolidate_sced_shadow_prices
GROUP BY ALL
