-- Day-ahead shadow prices parsed from raw report lines by header name, one row per hour and constraint.
WITH hdr AS (
  SELECT archive, member, list_transform(string_split(line, ','), lambda x: trim(x)) AS h
  FROM report_lines WHERE line_no = 1 AND member IS NOT NULL
), rows AS (
  SELECT l.archive, l.member, l.line_no, h.h,
         list_transform(string_split(l.line, ','), lambda x: nullif(trim(x), '')) AS v
  FROM report_lines l JOIN hdr h USING (archive, member)
  WHERE (l.line_no > 1 OR l.line_no IS NULL) AND starts_with(l.archive, 'dam_shadow_prices.')
    AND NOT ends_with(l.archive, '_xml.zip')
), f AS (
  SELECT archive, member, line_no,
         CASE WHEN list_position(h, 'DeliveryDate') > 0 THEN v[list_position(h, 'DeliveryDate')] END AS d,
         CASE WHEN list_position(h, 'HourEnding') > 0 THEN v[list_position(h, 'HourEnding')] END AS he,
         CASE WHEN list_position(h, 'DSTFlag') > 0 THEN v[list_position(h, 'DSTFlag')] END AS fl,
         CASE WHEN list_position(h, 'ConstraintID') > 0 THEN v[list_position(h, 'ConstraintID')] END AS cid,
         CASE WHEN list_position(h, 'ConstraintName') > 0 THEN v[list_position(h, 'ConstraintName')] END AS cname,
         CASE WHEN list_position(h, 'ShadowPrice') > 0 THEN v[list_position(h, 'ShadowPrice')] END AS sp,
         CASE WHEN list_position(h, 'MaxShadowPrice') > 0 THEN v[list_position(h, 'MaxShadowPrice')] END AS msp,
         CASE WHEN list_position(h, 'Limit') > 0 THEN v[list_position(h, 'Limit')] END AS lim,
         CASE WHEN list_position(h, 'Value') > 0 THEN v[list_position(h, 'Value')] END AS val,
         CASE WHEN list_position(h, 'ViolatedMW') > 0 THEN v[list_position(h, 'ViolatedMW')] END AS vio
  FROM rows
), p AS (
  SELECT CAST(try_strptime(d, '%m/%d/%Y') AS DATE) AS delivery_date,
         TRY_CAST(split_part(he, ':', 1) AS INTEGER) AS hour_ending, coalesce(upper(fl), 'N') AS dst_flag,
         TRY_CAST(cid AS BIGINT) AS constraint_id, cname AS constraint_name, TRY_CAST(sp AS DOUBLE) AS shadow_price,
         TRY_CAST(msp AS DOUBLE) AS max_shadow_price, TRY_CAST(lim AS DOUBLE) AS limit_mw,
         TRY_CAST(val AS DOUBLE) AS value_mw, TRY_CAST(vio AS DOUBLE) AS violated_mw, archive, member, line_no
  FROM f
)
SELECT delivery_date, hour_ending, dst_flag, constraint_id, constraint_name, shadow_price, max_shadow_price,
       limit_mw, value_mw, violated_mw
FROM p WHERE delivery_date IS NOT NULL AND hour_ending IS NOT NULL AND constraint_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_date, hour_ending, dst_flag, constraint_id
                           ORDER BY archive DESC, member DESC, line_no DESC NULLS LAST) = 1
