-- uses: annual_revenue
-- The yearly per-battery revenue table as exported.
SELECT * FROM annual_revenue
