-- Rows whose four indexed categories are neither null nor ''.
SELECT file_path, line_no FROM batch_rows
WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv') AND Gender IS NOT NULL AND Gender <> '' AND MainBranch IS NOT NULL AND MainBranch <> '' AND Country IS NOT NULL AND Country <> '' AND HaveWorkedWith IS NOT NULL AND HaveWorkedWith <> ''
