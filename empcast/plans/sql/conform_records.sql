-- Records: JSON objects whose keys are all field names, in the fixed 15-column order.
SELECT partition, "offset",
       json_extract_string(value, '$."id"') AS id,
       json_extract_string(value, '$."Age"') AS Age,
       json_extract_string(value, '$."Accessibility"') AS Accessibility,
       json_extract_string(value, '$."EdLevel"') AS EdLevel,
       json_extract_string(value, '$."Employment"') AS Employment,
       json_extract_string(value, '$."Gender"') AS Gender,
       json_extract_string(value, '$."MentalHealth"') AS MentalHealth,
       json_extract_string(value, '$."MainBranch"') AS MainBranch,
       json_extract_string(value, '$."YearsCode"') AS YearsCode,
       json_extract_string(value, '$."YearsCodePro"') AS YearsCodePro,
       json_extract_string(value, '$."Country"') AS Country,
       json_extract_string(value, '$."PreviousSalary"') AS PreviousSalary,
       json_extract_string(value, '$."HaveWorkedWith"') AS HaveWorkedWith,
       json_extract_string(value, '$."ComputerSkills"') AS ComputerSkills,
       json_extract_string(value, '$."Employed"') AS Employed
FROM (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", CASE WHEN json_valid(value) THEN value END AS value FROM survey_messages)
WHERE coalesce(json_valid(value) AND json_type(value) = 'OBJECT', false) AND list_has_all(['id', 'Age', 'Accessibility', 'EdLevel', 'Employment', 'Gender', 'MentalHealth', 'MainBranch', 'YearsCode', 'YearsCodePro', 'Country', 'PreviousSalary', 'HaveWorkedWith', 'ComputerSkills', 'Employed'], json_keys(value))
