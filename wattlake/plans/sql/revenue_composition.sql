-- uses: daily_ledger
-- Total fleet revenue of each stream and its share of all revenue.
WITH t AS (SELECT sum(dam_energy) AS dam_energy, sum(rt_energy) AS rt_energy, sum(regup) AS regup,
                  sum(regdown) AS regdown, sum(rrs) AS rrs, sum(ecrs) AS ecrs, sum(nonspin) AS nonspin,
                  sum(total) AS total FROM daily_ledger),
     l AS (UNPIVOT (SELECT dam_energy, rt_energy, regup, regdown, rrs, ecrs, nonspin FROM t)
           ON dam_energy, rt_energy, regup, regdown, rrs, ecrs, nonspin INTO NAME stream VALUE revenue)
SELECT stream, coalesce(revenue, 0.0) AS revenue,
       CASE WHEN coalesce((SELECT total FROM t), 0) = 0 THEN 0.0 ELSE revenue / (SELECT total FROM t) END AS share
FROM l
