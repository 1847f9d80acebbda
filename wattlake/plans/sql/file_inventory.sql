-- Files, rows and storage rows per disclosure report family and year.
WITH f AS (
  SELECT source_file, resource_type,
         regexp_extract(source_file, '-(\d{2}-[A-Za-z]{3}-\d{2})\.csv$', 1) AS stamp,
         regexp_replace(source_file, '-\d{2}-[A-Za-z]{3}-\d{2}\.csv$', '') AS family
  FROM dam_awards
), y AS (
  SELECT *, CASE WHEN CAST(right(stamp, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                 + CAST(right(stamp, 2) AS INTEGER) AS year
  FROM f WHERE stamp <> ''
)
SELECT family, CAST(year AS INTEGER) AS year, count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
       count(*) FILTER (WHERE resource_type = 'PWRSTR') AS storage_rows
FROM y GROUP BY family, year
