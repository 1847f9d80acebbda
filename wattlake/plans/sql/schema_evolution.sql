-- Columns seen in each report family's headers over time, classed by name.
WITH h AS (
  SELECT split_part(archive, '.', 1) AS family,
         CAST(try_strptime(regexp_extract(archive, '\.(\d{8})', 1), '%Y%m%d') AS DATE) AS d,
         archive, member, unnest(string_split(line, ',')) AS c
  FROM report_lines
  WHERE line_no = 1 AND member IS NOT NULL AND NOT ends_with(archive, '_xml.zip')
), u AS (SELECT DISTINCT family, d, archive, member, trim(c) AS column_name FROM h)
SELECT family, column_name, count(*) AS n_files, min(d) AS first_date, max(d) AS last_date,
       contains(column_name, 'Price') OR contains(column_name, 'LMP') OR contains(column_name, 'MCPC') AS is_price,
       contains(column_name, 'Date') OR contains(column_name, 'Time') OR contains(column_name, 'Hour')
         OR contains(column_name, 'Interval') AS is_time,
       contains(column_name, 'SettlementPoint') OR contains(column_name, 'Bus') OR contains(column_name, 'Resource')
         OR contains(column_name, 'Zone') AS is_location
FROM u GROUP BY family, column_name
