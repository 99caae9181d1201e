-- Nine-feature training rows with their label (null kept), per batch file.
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
), t AS (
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
)
SELECT t.file_path, t.line_no,
       [CAST(CASE WHEN t.Age = '>35' THEN 1 ELSE 0 END AS DOUBLE), CAST(t.YearsCode AS DOUBLE), CAST(t.YearsCodePro AS DOUBLE),
        t.PreviousSalary, CAST(t.ComputerSkills AS DOUBLE), CAST(v_Gender.category_index AS DOUBLE), CAST(v_MainBranch.category_index AS DOUBLE), CAST(v_Country.category_index AS DOUBLE), CAST(v_HaveWorkedWith.category_index AS DOUBLE)] AS features,
       t.Employed
FROM t
JOIN v AS v_Gender ON v_Gender.file_path = t.file_path AND v_Gender.column_name = 'Gender' AND v_Gender.value = t.Gender
JOIN v AS v_MainBranch ON v_MainBranch.file_path = t.file_path AND v_MainBranch.column_name = 'MainBranch' AND v_MainBranch.value = t.MainBranch
JOIN v AS v_Country ON v_Country.file_path = t.file_path AND v_Country.column_name = 'Country' AND v_Country.value = t.Country
JOIN v AS v_HaveWorkedWith ON v_HaveWorkedWith.file_path = t.file_path AND v_HaveWorkedWith.column_name = 'HaveWorkedWith' AND v_HaveWorkedWith.value = t.HaveWorkedWith
WHERE t.YearsCode IS NOT NULL AND t.YearsCodePro IS NOT NULL AND t.ComputerSkills IS NOT NULL
  AND t.PreviousSalary IS NOT NULL AND NOT isnan(t.PreviousSalary)
