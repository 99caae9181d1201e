-- Shares of category values per topic batch and in the batch before, with half the sum of their differences.
WITH RECURSIVE rec AS (
  SELECT partition, "offset", "timestamp",
         json_extract_string(value, '$."Gender"') AS Gender,
         json_extract_string(value, '$."MainBranch"') AS MainBranch,
         json_extract_string(value, '$."Country"') AS Country,
         json_extract_string(value, '$."HaveWorkedWith"') AS HaveWorkedWith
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
), long AS (
  SELECT partition, batch_id, unnest(['Gender', 'MainBranch', 'Country', 'HaveWorkedWith']) AS column_name,
         coalesce(unnest([Gender, MainBranch, Country, HaveWorkedWith]), '') AS value
  FROM r JOIN m USING (partition, rn)
), counted AS (
  SELECT partition, batch_id, column_name, value, count(*) AS n FROM long GROUP BY partition, batch_id, column_name, value
), s AS (
  SELECT partition, batch_id, column_name, value, n / sum(n) OVER (PARTITION BY partition, batch_id, column_name) AS share
  FROM counted
), pairs AS (
  SELECT partition, batch_id, column_name, value, sum(a) AS share, sum(b) AS previous_share FROM (
    SELECT partition, batch_id, column_name, value, share AS a, 0 AS b FROM s
    UNION ALL SELECT partition, batch_id + 1, column_name, value, 0, share FROM s)
  WHERE batch_id > 1 AND (partition, batch_id) IN (SELECT (partition, batch_id) FROM s)
  GROUP BY partition, batch_id, column_name, value
)
SELECT partition, CAST(batch_id AS INTEGER) AS batch_id, column_name, value, share, previous_share,
       sum(abs(share - previous_share)) OVER (PARTITION BY partition, batch_id, column_name) / 2 AS shift
FROM pairs
