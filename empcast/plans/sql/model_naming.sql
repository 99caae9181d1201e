-- Distinct logged model id texts as integers and model names.
SELECT model_id_text, model_id, CASE WHEN model_id IS NOT NULL THEN 'rf_employment_model_' || CAST(model_id AS VARCHAR) END AS model_name
FROM (SELECT model_id_text, CASE WHEN regexp_matches(model_id_text, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(model_id_text) AS INTEGER) END AS model_id FROM (SELECT DISTINCT model_id AS model_id_text FROM prediction_history))
