-- The 20 rows with the smallest line numbers of each file.
SELECT file_path, line_no, id, Age, Accessibility, EdLevel, Employment, Gender, MentalHealth, MainBranch, YearsCode, YearsCodePro, Country, PreviousSalary, HaveWorkedWith, ComputerSkills, Employed
FROM batch_rows
WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv')
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) <= 20
