-- uses: annual_revenue
-- The ten best batteries of each year by revenue per MW.
SELECT year, rank, resource_name, revenue_per_mw, total FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue_per_mw DESC NULLS LAST, resource_name)
                    AS INTEGER) AS rank, resource_name, revenue_per_mw, total
  FROM annual_revenue
) WHERE rank <= 10
