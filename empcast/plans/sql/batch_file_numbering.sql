-- CSV files numbered from 1 by name (binary order) within their folder, with their line counts.
SELECT file_path,
       CAST(row_number() OVER (PARTITION BY regexp_extract(file_path, '^(.*)/[^/]*$', 1)
                               ORDER BY regexp_extract(file_path, '([^/]*)$', 1), file_path) AS INTEGER) AS batch_number,
       n_lines
FROM (SELECT file_path, count(*) AS n_lines FROM batch_rows WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv') GROUP BY file_path)
