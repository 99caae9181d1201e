-- Shares of category values in training rows and in requests, and half the sum of their differences per field.
WITH t AS (
  SELECT unnest(['age', 'accessibility', 'edlevel', 'gender', 'mentalhealth', 'mainbranch', 'haveworkedwith']) AS field,
         coalesce(unnest([Age, Accessibility, EdLevel, Gender, MentalHealth, MainBranch, HaveWorkedWith]), '') AS value
  FROM batch_rows WHERE suffix(file_path, '.csv')
), p AS (
  SELECT payload FROM (SELECT DISTINCT ON (request_id) request_id, route, CASE WHEN json_valid(payload) THEN payload END AS payload FROM prediction_requests)
  WHERE route IN ('predict-employed', 'predict-multi-models') AND coalesce(json_type(payload) = 'OBJECT', false)
), d AS (
  SELECT unnest([{'field': 'age', 'byDefault': '<35'}, {'field': 'accessibility', 'byDefault': 'No'}, {'field': 'edlevel', 'byDefault': 'Undergraduate'},
                 {'field': 'gender', 'byDefault': 'Man'}, {'field': 'mentalhealth', 'byDefault': 'No'}, {'field': 'mainbranch', 'byDefault': 'Dev'},
                 {'field': 'haveworkedwith', 'byDefault': ''}]) AS f
), r AS (
  SELECT f.field, CASE WHEN json_type(payload, '$.' || f.field) IS NULL THEN f.byDefault ELSE coalesce(json_extract_string(payload, '$.' || f.field), '') END AS value
  FROM p, d
), both_sides AS (
  SELECT field, value, 1 AS a, 0 AS b FROM t UNION ALL SELECT field, value, 0, 1 FROM r
), counts AS (
  SELECT field, value, sum(a) AS a, sum(b) AS b FROM both_sides GROUP BY field, value
), shares AS (
  SELECT field, value, a / sum(a) OVER (PARTITION BY field) AS training_share, b / sum(b) OVER (PARTITION BY field) AS request_share
  FROM counts
)
SELECT field, value, training_share, request_share, sum(abs(training_share - request_share)) OVER (PARTITION BY field) / 2 AS skew FROM shares
