-- Messages that are not records, with the reason.
SELECT partition, "offset", reason, value
FROM (
  SELECT partition, "offset", value,
         CASE WHEN value IS NULL OR NOT json_valid(value) THEN 'not_json'
              WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
              WHEN NOT list_has_all(['id', 'Age', 'Accessibility', 'EdLevel', 'Employment', 'Gender', 'MentalHealth', 'MainBranch', 'YearsCode', 'YearsCodePro', 'Country', 'PreviousSalary', 'HaveWorkedWith', 'ComputerSkills', 'Employed'], json_keys(value)) THEN 'unknown_key' END AS reason
  FROM (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value FROM survey_messages)
)
WHERE reason IS NOT NULL
