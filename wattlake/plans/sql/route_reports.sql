-- Archives sorted into report families, with those to skip flagged.
SELECT archive, split_part(archive, '.', 1) AS family,
       CASE WHEN ends_with(archive, '_xml.zip') THEN 'xml'
            WHEN bool_or(member IS NULL) THEN 'damaged' ELSE 'report' END AS status,
       count(DISTINCT member) AS n_members, count(*) FILTER (WHERE line_no > 1) AS n_data_lines
FROM report_lines GROUP BY archive
