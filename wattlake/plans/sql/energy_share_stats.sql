-- uses: annual_revenue
-- Per year, mean and median energy share of earning batteries and signs of energy revenue.
SELECT year,
       coalesce(avg(energy_pct) FILTER (WHERE total > 0), 0.0) AS mean_energy_pct,
       coalesce(median(energy_pct) FILTER (WHERE total > 0), 0.0) AS median_energy_pct,
       count(*) FILTER (WHERE dam_energy + rt_energy > 0) AS n_positive_energy,
       count(*) FILTER (WHERE dam_energy + rt_energy < 0) AS n_negative_energy
FROM annual_revenue GROUP BY year
