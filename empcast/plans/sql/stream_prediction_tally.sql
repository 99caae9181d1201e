-- The running tally for models 1, 2 and 3 over the whole log.
SELECT [1, 2, 3] AS model_ids,
       count(*) FILTER (WHERE employment_status = 'Employed') AS employed_count,
       count(*) FILTER (WHERE employment_status = 'Unemployed') AS unemployed_count
FROM (SELECT CASE WHEN regexp_matches(model_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(model_id) AS INTEGER) END AS mid, employment_status FROM prediction_history)
WHERE mid IN (1, 2, 3)
