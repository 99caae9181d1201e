-- Each requested model looked up among the ranks of CSV files that have a training row.
WITH files AS (
  SELECT file_path, row_number() OVER (PARTITION BY regexp_extract(file_path, '^(.*)/[^/]*$', 1)
                                       ORDER BY regexp_extract(file_path, '([^/]*)$', 1), file_path) AS model_id,
         trained
  FROM (SELECT file_path, bool_or(Gender IS NOT NULL AND Gender <> '' AND MainBranch IS NOT NULL AND MainBranch <> '' AND Country IS NOT NULL AND Country <> '' AND HaveWorkedWith IS NOT NULL AND HaveWorkedWith <> '' AND CASE WHEN regexp_matches(YearsCode, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(YearsCode) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_matches(YearsCodePro, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(YearsCodePro) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_matches(ComputerSkills, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(ComputerSkills) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_matches(Employed, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(Employed) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_matches(PreviousSalary, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(PreviousSalary) AS DOUBLE) END IS NOT NULL) AS trained FROM batch_rows WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.csv') GROUP BY file_path)
), known AS (SELECT DISTINCT CAST(model_id AS INTEGER) AS model_id FROM files WHERE trained)
SELECT f.request_id, f.position, f.model_id, k.model_id IS NOT NULL AS found,
       CASE WHEN k.model_id IS NULL THEN 'Model not found' END AS error
FROM (SELECT request_id, position, CASE WHEN json_type(e) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$') AS INTEGER)
            WHEN json_type(e) = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$'), '^[0-9]+$')
            THEN TRY_CAST(json_extract_string(e, '$') AS INTEGER) END AS model_id
FROM (
  SELECT r.request_id, CAST(i.i AS INTEGER) AS position, json_extract(r.arr, '$[' || i.i || ']') AS e
  FROM (SELECT request_id, json_extract(payload, '$.model_ids') AS arr
        FROM (SELECT * FROM (SELECT DISTINCT ON (request_id) request_id, received_at, route, path_model_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM prediction_requests) WHERE route IN ('predict-employed', 'predict-multi-models') AND coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false)) WHERE route = 'predict-multi-models' AND json_type(payload, '$.model_ids') = 'ARRAY') r,
       LATERAL (SELECT unnest(range(CAST(json_array_length(r.arr) AS BIGINT))) AS i) i
)) f LEFT JOIN known k ON k.model_id = f.model_id
