-- The stream gives the same kept records as one pass over the table.
WITH RECURSIVE rec AS (
  SELECT partition, "offset", "timestamp",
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
  FROM (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
               CASE WHEN json_valid(value) THEN value END AS value FROM survey_messages)
  WHERE coalesce(json_type(value) = 'OBJECT', false) AND list_has_all(['id', 'Age', 'Accessibility', 'EdLevel', 'Employment', 'Gender', 'MentalHealth', 'MainBranch', 'YearsCode', 'YearsCodePro', 'Country', 'PreviousSalary', 'HaveWorkedWith', 'ComputerSkills', 'Employed'], json_keys(value))
), m AS (
  SELECT *, epoch_us("timestamp") AS t, row_number() OVER (PARTITION BY partition ORDER BY "offset") AS rn FROM rec
), r AS (
  SELECT partition, rn, t, 1 AS batch_id, 1 AS cnt, t AS last_close, (1 >= 10000 OR t - t >= 10000000) AS closes_batch
  FROM m WHERE rn = 1
  UNION ALL
  SELECT m.partition, m.rn, m.t,
         CASE WHEN r.closes_batch THEN r.batch_id + 1 ELSE r.batch_id END,
         CASE WHEN r.closes_batch THEN 1 ELSE r.cnt + 1 END,
         CASE WHEN r.closes_batch THEN r.t ELSE r.last_close END,
         (CASE WHEN r.closes_batch THEN 1 ELSE r.cnt + 1 END) >= 10000
           OR m.t - (CASE WHEN r.closes_batch THEN r.t ELSE r.last_close END) >= 10000000
  FROM r JOIN m ON m.partition = r.partition AND m.rn = r.rn + 1
  WHERE r.batch_id <= 3
)
SELECT m.partition, m."offset", CAST(r.batch_id AS INTEGER) AS batch_id, r.closes_batch, m.id, m.Age, m.Accessibility, m.EdLevel, m.Employment, m.Gender, m.MentalHealth, m.MainBranch, m.YearsCode, m.YearsCodePro, m.Country, m.PreviousSalary, m.HaveWorkedWith, m.ComputerSkills, m.Employed
FROM r JOIN m USING (partition, rn)
WHERE r.batch_id <= 3
