-- Whether each SCED shadow-price report file's data rows are in time order.
WITH files AS (
  SELECT DISTINCT archive, member FROM report_lines
  WHERE starts_with(archive, 'sced_shadow_prices.') AND NOT ends_with(archive, '_xml.zip') AND member IS NOT NULL
), hdr AS (
  SELECT archive, member, list_transform(string_split(line, ','), lambda x: trim(x)) AS h
  FROM report_lines WHERE line_no = 1 AND member IS NOT NULL
), rows AS (
  SELECT l.archive, l.member, l.line_no,
         trim(string_split(l.line, ',')[list_position(h.h, 'SCEDTimestamp')]) AS t
  FROM report_lines l JOIN hdr h USING (archive, member)
  WHERE l.line_no > 1 AND starts_with(l.archive, 'sced_shadow_prices.') AND NOT ends_with(l.archive, '_xml.zip')
), ts AS (
  SELECT archive, member, line_no,
         coalesce(try_strptime(t, '%m/%d/%Y %H:%M:%S'), try_strptime(t, '%m/%d/%Y %I:%M:%S %p')) AS ts
  FROM rows
), back AS (
  SELECT archive, member,
         count(*) FILTER (WHERE ts < prev) AS n
  FROM (SELECT *, lag(ts) OVER (PARTITION BY archive, member ORDER BY line_no) AS prev FROM ts)
  GROUP BY archive, member
)
SELECT f.archive, f.member, coalesce(b.n, 0) = 0 AS in_order, coalesce(b.n, 0) AS n_violations
FROM files f LEFT JOIN back b USING (archive, member)
