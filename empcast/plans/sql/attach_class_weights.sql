-- Every training row with its label's weight in its file.
WITH w AS (
SELECT file_path, Employed, count(*) AS class_count,
       CAST(sum(count(*)) OVER (PARTITION BY file_path) AS DOUBLE) / (2 * count(*)) AS weight
FROM (SELECT * FROM (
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
) t WHERE Gender IS NOT NULL AND MainBranch IS NOT NULL AND Country IS NOT NULL AND HaveWorkedWith IS NOT NULL AND YearsCode IS NOT NULL AND YearsCodePro IS NOT NULL AND ComputerSkills IS NOT NULL AND Employed IS NOT NULL AND PreviousSalary IS NOT NULL AND NOT isnan(PreviousSalary))
GROUP BY file_path, Employed
)
SELECT t.file_path, t.line_no, t.Employed, w.weight
FROM (SELECT * FROM (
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
) t WHERE Gender IS NOT NULL AND MainBranch IS NOT NULL AND Country IS NOT NULL AND HaveWorkedWith IS NOT NULL AND YearsCode IS NOT NULL AND YearsCodePro IS NOT NULL AND ComputerSkills IS NOT NULL AND Employed IS NOT NULL AND PreviousSalary IS NOT NULL AND NOT isnan(PreviousSalary)) t JOIN w ON w.file_path = t.file_path AND w.Employed = t.Employed
