-- Pieces of haveworkedwith split at every ';' (absent counts as '', non-strings give null).
SELECT request_id,
       CAST(CASE WHEN json_type(payload, '$.haveworkedwith') IS NULL THEN 1
                 WHEN json_type(payload, '$.haveworkedwith') = 'VARCHAR' THEN len(string_split(json_extract_string(payload, '$.haveworkedwith'), ';')) END AS INTEGER) AS skill_count
FROM (SELECT * FROM (SELECT DISTINCT ON (request_id) request_id, received_at, route, path_model_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM prediction_requests) WHERE route IN ('predict-employed', 'predict-multi-models') AND coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false))
