-- Per file and column: values ranked by count descending, ties by value, from 0.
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
