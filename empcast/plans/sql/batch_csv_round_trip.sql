-- Every batch row read back as text, with null and '' both as ''.
SELECT file_path, line_no, coalesce(id, '') AS id, coalesce(Age, '') AS Age, coalesce(Accessibility, '') AS Accessibility, coalesce(EdLevel, '') AS EdLevel, coalesce(Employment, '') AS Employment, coalesce(Gender, '') AS Gender, coalesce(MentalHealth, '') AS MentalHealth, coalesce(MainBranch, '') AS MainBranch, coalesce(YearsCode, '') AS YearsCode, coalesce(YearsCodePro, '') AS YearsCodePro, coalesce(Country, '') AS Country, coalesce(PreviousSalary, '') AS PreviousSalary, coalesce(HaveWorkedWith, '') AS HaveWorkedWith, coalesce(ComputerSkills, '') AS ComputerSkills, coalesce(Employed, '') AS Employed
FROM batch_rows
WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv')
