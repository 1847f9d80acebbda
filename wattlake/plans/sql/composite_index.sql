-- uses: capacity_weighted_index, duration_normalized_index, location_neutral_index, vintage_adjusted_index, risk_adjusted_index
-- Weighted blend of five fleet revenue indices.
SELECT 0.3 * coalesce(c.index, 0) + 0.2 * coalesce(d.index, 0) + 0.2 * coalesce(l.index, 0)
         + 0.15 * coalesce(v.index, 0) + 0.15 * coalesce(r.index, 0) AS composite,
       c.index AS capacity_weighted, d.index AS duration_normalized, l.index AS location_neutral,
       v.index AS vintage_adjusted, r.index AS risk_adjusted
FROM capacity_weighted_index c, duration_normalized_index d, location_neutral_index l, vintage_adjusted_index v,
     risk_adjusted_index r
