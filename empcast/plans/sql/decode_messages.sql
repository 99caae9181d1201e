-- Each distinct message: whether it is a JSON object, and its 15 fields as text.
SELECT partition, "offset", is_object,
       CASE WHEN is_object THEN id END AS id,
       CASE WHEN is_object THEN Age END AS Age,
       CASE WHEN is_object THEN Accessibility END AS Accessibility,
       CASE WHEN is_object THEN EdLevel END AS EdLevel,
       CASE WHEN is_object THEN Employment END AS Employment,
       CASE WHEN is_object THEN Gender END AS Gender,
       CASE WHEN is_object THEN MentalHealth END AS MentalHealth,
       CASE WHEN is_object THEN MainBranch END AS MainBranch,
       CASE WHEN is_object THEN YearsCode END AS YearsCode,
       CASE WHEN is_object THEN YearsCodePro END AS YearsCodePro,
       CASE WHEN is_object THEN Country END AS Country,
       CASE WHEN is_object THEN PreviousSalary END AS PreviousSalary,
       CASE WHEN is_object THEN HaveWorkedWith END AS HaveWorkedWith,
       CASE WHEN is_object THEN ComputerSkills END AS ComputerSkills,
       CASE WHEN is_object THEN Employed END AS Employed
FROM (
  SELECT partition, "offset", coalesce(json_valid(value) AND json_type(value) = 'OBJECT', false) AS is_object,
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
)
