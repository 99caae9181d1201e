-- The seven exact-equality flags of each predict request.
SELECT request_id,
       CAST(CASE WHEN json_type(payload, '$.age') IS NULL THEN 0 WHEN coalesce(json_type(payload, '$.age') = 'VARCHAR' AND json_extract_string(payload, '$.age') = '<35', false) THEN 0 ELSE 1 END AS INTEGER) AS age_flag,
       CAST(CASE WHEN coalesce(json_type(payload, '$.accessibility') = 'VARCHAR' AND json_extract_string(payload, '$.accessibility') = 'Yes', false) THEN 1 ELSE 0 END AS INTEGER) AS accessibility_flag,
       CAST(CASE WHEN json_type(payload, '$.edlevel') IS NULL THEN 0 WHEN coalesce(json_type(payload, '$.edlevel') = 'VARCHAR' AND json_extract_string(payload, '$.edlevel') = 'Undergraduate', false) THEN 0 ELSE 1 END AS INTEGER) AS edlevel_flag,
       CAST(CASE WHEN json_type(payload, '$.employment') IS NULL THEN 1 WHEN json_type(payload, '$.employment') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(payload, '$.employment') AS DOUBLE) = 1 THEN 1 WHEN json_type(payload, '$.employment') = 'BOOLEAN' AND json_extract_string(payload, '$.employment') = 'true' THEN 1 ELSE 0 END AS INTEGER) AS employment_flag,
       CAST(CASE WHEN json_type(payload, '$.gender') IS NULL THEN 1 WHEN coalesce(json_type(payload, '$.gender') = 'VARCHAR' AND json_extract_string(payload, '$.gender') = 'Man', false) THEN 1 ELSE 0 END AS INTEGER) AS gender_flag,
       CAST(CASE WHEN coalesce(json_type(payload, '$.mentalhealth') = 'VARCHAR' AND json_extract_string(payload, '$.mentalhealth') = 'Yes', false) THEN 1 ELSE 0 END AS INTEGER) AS mentalhealth_flag,
       CAST(CASE WHEN json_type(payload, '$.mainbranch') IS NULL THEN 1 WHEN coalesce(json_type(payload, '$.mainbranch') = 'VARCHAR' AND json_extract_string(payload, '$.mainbranch') = 'Dev', false) THEN 1 ELSE 0 END AS INTEGER) AS mainbranch_flag
FROM (SELECT * FROM (SELECT DISTINCT ON (request_id) request_id, received_at, route, path_model_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM prediction_requests) WHERE route IN ('predict-employed', 'predict-multi-models') AND coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false))
