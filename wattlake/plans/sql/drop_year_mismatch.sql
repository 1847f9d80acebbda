-- uses: route_reports
-- Report files whose first data row falls in another year than the date in their archive name.
WITH hdr AS (
  SELECT archive, member, list_transform(string_split(line, ','), lambda x: trim(x)) AS h
  FROM report_lines WHERE line_no = 1 AND member IS NOT NULL
), rows AS (
  SELECT l.archive, l.member, l.line_no, h.h,
         list_transform(string_split(l.line, ','), lambda x: nullif(trim(x), '')) AS v
  FROM report_lines l JOIN hdr h USING (archive, member)
  WHERE l.line_no > 1 AND l.archive IN (SELECT archive FROM route_reports WHERE status = 'report')
), first_rows AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY archive, member ORDER BY line_no) = 1
), t AS (
  SELECT archive, member,
         CASE WHEN list_position(h, 'SCEDTimestamp') > 0 THEN v[list_position(h, 'SCEDTimestamp')] END AS ts,
         CASE WHEN list_position(h, 'DeliveryDate') > 0 THEN v[list_position(h, 'DeliveryDate')] END AS dd
  FROM first_rows
), y AS (
  SELECT archive, member,
         CAST(year(CAST(try_strptime(regexp_extract(archive, '\.(\d{8})', 1), '%Y%m%d') AS DATE)) AS INTEGER) AS file_year,
         CAST(year(coalesce(CAST(coalesce(try_strptime(ts, '%m/%d/%Y %H:%M:%S'), try_strptime(ts, '%m/%d/%Y %I:%M:%S %p'))
                                      AS DATE),
                            CAST(try_strptime(dd, '%m/%d/%Y') AS DATE))) AS INTEGER) AS row_year
  FROM t
)
SELECT archive, member, file_year, row_year FROM y WHERE file_year <> row_year
