-- uses: daily_ledger, storage_master_list
-- Suspicious day-to-day changes per battery.
WITH l AS (
  SELECT resource_name, date, energy, regup, regdown, rrs, ecrs, total,
         lag(energy) OVER w AS pe, lag(regup) OVER w AS pu, lag(regdown) OVER w AS pd, lag(rrs) OVER w AS pr,
         lag(ecrs) OVER w AS pc, lag(total) OVER w AS pt
  FROM daily_ledger WINDOW w AS (PARTITION BY resource_name ORDER BY date)
)
SELECT l.resource_name,
       count(*) FILTER (WHERE pe IS NOT NULL AND abs(energy - pe) > m.max_capacity_mw * 4800) AS charge_violations,
       count(*) FILTER (WHERE pe IS NOT NULL AND (pu > 0 OR pd > 0 OR pr > 0 OR pc > 0)
                        AND regup = 0 AND regdown = 0 AND rrs = 0 AND ecrs = 0 AND total < 0.5 * pt) AS as_failures
FROM l LEFT JOIN storage_master_list m USING (resource_name)
GROUP BY l.resource_name
