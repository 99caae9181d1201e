-- The label typed as an integer and mapped to its employment label.
SELECT file_path, line_no,
       CASE WHEN e = 1 THEN 'Employed' WHEN e = 0 THEN 'Unemployed' ELSE 'Other' END AS employment_label
FROM (SELECT file_path, line_no, CASE WHEN regexp_matches(Employed, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(Employed) AS INTEGER) END AS e FROM batch_rows WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv'))
