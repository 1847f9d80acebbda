-- uses: daily_ledger, tbx_daily
-- Settled energy revenue against the two-hour arbitrage benchmark, per battery and month.
WITH best AS (
  SELECT trim(s.resource_name) AS resource_name, t.date, greatest(sum(t.da_revenue), sum(t.rt_revenue)) AS potential
  FROM tbx_daily t JOIN battery_specs s USING (unit_name) WHERE trim(s.resource_name) <> '' GROUP BY 1, 2
)
SELECT l.resource_name, strftime(l.date, '%Y-%m') AS month, count(*) AS days, sum(l.energy) AS earned,
       sum(b.potential) AS potential, sum(l.energy) / nullif(sum(b.potential), 0) AS capture
FROM daily_ledger l JOIN best b ON b.resource_name = l.resource_name AND b.date = l.date GROUP BY 1, 2
