-- Distinct category values per file and column against min(10,000, training rows).
WITH v AS (
  SELECT file_path, column_name, count(*) AS n_values FROM (SELECT file_path, column_name, value, value_count,
       CAST(row_number() OVER (PARTITION BY file_path, column_name ORDER BY value_count DESC, value) - 1 AS INTEGER) AS category_index
FROM (
  SELECT file_path, column_name, value, count(*) AS value_count
  FROM (
    SELECT file_path, unnest(['Gender', 'MainBranch', 'Country', 'HaveWorkedWith']) AS column_name,
           unnest([Gender, MainBranch, Country, HaveWorkedWith]) AS value
    FROM batch_rows WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv')
  ) WHERE value IS NOT NULL AND value <> ''
  GROUP BY file_path, column_name, value
)) GROUP BY file_path, column_name
), f AS (
  SELECT DISTINCT file_path FROM batch_rows WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv')
), g AS (
  SELECT file_path, unnest(['Gender', 'MainBranch', 'Country', 'HaveWorkedWith']) AS column_name FROM f
), n AS (
  SELECT file_path, count(*) AS n_rows FROM (SELECT * FROM (
SELECT file_path, line_no,
       CASE WHEN regexp_matches(id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
       NULLIF(Age, '') AS Age,
       NULLIF(Accessibility, '') AS Accessibility,
       NULLIF(EdLevel, '') AS EdLevel,
       CASE WHEN regexp_matches(Employment, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(Employment) AS INTEGER) END AS Employment,
       NULLIF(Gender, '') AS Gender,
       NULLIF(MentalHealth, '') AS MentalHealth,
       NULLIF(MainBranch, '') AS MainBranch,
       CASE WHEN regexp_matches(YearsCode, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(YearsCode) AS INTEGER) END AS YearsCode,
       CASE WHEN regexp_matches(YearsCodePro, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(YearsCodePro) AS INTEGER) END AS YearsCodePro,
       NULLIF(Country, '') AS Country,
       CASE WHEN regexp_matches(PreviousSalary, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(PreviousSalary) AS DOUBLE) END AS PreviousSalary,
       NULLIF(HaveWorkedWith, '') AS HaveWorkedWith,
       CASE WHEN regexp_matches(ComputerSkills, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(ComputerSkills) AS INTEGER) END AS ComputerSkills,
       CASE WHEN regexp_matches(Employed, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(Employed) AS INTEGER) END AS Employed
FROM batch_rows
WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv')
) t WHERE Gender IS NOT NULL AND MainBranch IS NOT NULL AND Country IS NOT NULL AND HaveWorkedWith IS NOT NULL AND YearsCode IS NOT NULL AND YearsCodePro IS NOT NULL AND ComputerSkills IS NOT NULL AND Employed IS NOT NULL AND PreviousSalary IS NOT NULL AND NOT isnan(PreviousSalary)) GROUP BY file_path
)
SELECT g.file_path, g.column_name, coalesce(v.n_values, 0) AS n_values, coalesce(n.n_rows, 0) AS n_rows,
       least(10000, coalesce(n.n_rows, 0)) AS "limit",
       coalesce(v.n_values, 0) > least(10000, coalesce(n.n_rows, 0)) AS too_many
FROM g LEFT JOIN v USING (file_path, column_name) LEFT JOIN n USING (file_path)
