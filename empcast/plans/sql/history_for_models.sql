-- Log entries of models 1 and 3.
SELECT entry_id, model_id, employment_status
FROM (SELECT entry_id, CASE WHEN regexp_matches(model_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(model_id) AS INTEGER) END AS model_id, employment_status FROM prediction_history)
WHERE model_id IN (1, 3)
