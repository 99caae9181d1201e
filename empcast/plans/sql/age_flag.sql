-- The Age text and its flag: 1 only for exactly '>35'.
SELECT file_path, line_no, Age, CASE WHEN Age = '>35' THEN 1 ELSE 0 END AS Age_numeric
FROM batch_rows
WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv')
