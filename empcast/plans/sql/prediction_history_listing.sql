-- The prediction log in entry order with integer model ids.
SELECT entry_id, logged_at, request_id, position, CASE WHEN regexp_matches(model_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(model_id) AS INTEGER) END AS model_id, input_data, employment_status
FROM prediction_history
ORDER BY entry_id
