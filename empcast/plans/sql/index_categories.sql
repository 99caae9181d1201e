-- Each row's four category indices in its file's vocabulary; rows with a missing category drop.
WITH v AS (
SELECT file_path, column_name, value, value_count,
       CAST(row_number() OVER (PARTITION BY file_path, column_name ORDER BY value_count DESC, value) - 1 AS INTEGER) AS category_index
FROM (
  SELECT file_path, column_name, value, count(*) AS value_count
  FROM (
    SELECT file_path, unnest(['Gender', 'MainBranch', 'Country', 'HaveWorkedWith']) AS column_name,
           unnest([Gender, MainBranch, Country, HaveWorkedWith]) AS value
    FROM batch_rows WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv')
  ) WHERE value IS NOT NULL AND value <> ''
  GROUP BY file_path, column_name, value
)
)
SELECT r.file_path, r.line_no, CAST(v_Gender.category_index AS DOUBLE) AS Gender_index, CAST(v_MainBranch.category_index AS DOUBLE) AS MainBranch_index, CAST(v_Country.category_index AS DOUBLE) AS Country_index, CAST(v_HaveWorkedWith.category_index AS DOUBLE) AS HaveWorkedWith_index
FROM batch_rows r
JOIN v AS v_Gender ON v_Gender.file_path = r.file_path AND v_Gender.column_name = 'Gender' AND v_Gender.value = r.Gender
JOIN v AS v_MainBranch ON v_MainBranch.file_path = r.file_path AND v_MainBranch.column_name = 'MainBranch' AND v_MainBranch.value = r.MainBranch
JOIN v AS v_Country ON v_Country.file_path = r.file_path AND v_Country.column_name = 'Country' AND v_Country.value = r.Country
JOIN v AS v_HaveWorkedWith ON v_HaveWorkedWith.file_path = r.file_path AND v_HaveWorkedWith.column_name = 'HaveWorkedWith' AND v_HaveWorkedWith.value = r.HaveWorkedWith
WHERE suffix(regexp_extract(r.file_path, '([^/]*)$', 1), '.csv')
