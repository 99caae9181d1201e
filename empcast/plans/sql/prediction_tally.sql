-- Employed and Unemployed log entries of the models in each tally request's list.
WITH t AS (
  SELECT * FROM (SELECT DISTINCT ON (request_id) request_id, received_at, route, path_model_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM prediction_requests) WHERE route = 'aggregate-predict' AND coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false)
), ids AS (
  SELECT request_id, position, CASE WHEN json_type(e) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$') AS INTEGER)
            WHEN json_type(e) = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$'), '^[0-9]+$')
            THEN TRY_CAST(json_extract_string(e, '$') AS INTEGER) END AS model_id FROM (SELECT r.request_id, CAST(i.i AS INTEGER) AS position, json_extract(r.arr, '$[' || i.i || ']') AS e
  FROM (SELECT request_id, json_extract(payload, '$.model_ids') AS arr FROM t WHERE json_type(payload, '$.model_ids') = 'ARRAY') r,
       LATERAL (SELECT unnest(range(CAST(json_array_length(r.arr) AS BIGINT))) AS i) i)
), per_model AS (
  SELECT CASE WHEN regexp_matches(model_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(model_id) AS INTEGER) END AS model_id,
         count(*) FILTER (WHERE employment_status = 'Employed') AS employed,
         count(*) FILTER (WHERE employment_status = 'Unemployed') AS unemployed
  FROM prediction_history GROUP BY 1
), sums AS (
  SELECT d.request_id, sum(p.employed) AS employed, sum(p.unemployed) AS unemployed
  FROM (SELECT DISTINCT request_id, model_id FROM ids WHERE model_id IS NOT NULL) d
  JOIN per_model p ON p.model_id = d.model_id
  GROUP BY d.request_id
), lists AS (
  SELECT request_id, list(model_id ORDER BY position) FILTER (WHERE model_id IS NOT NULL) AS model_ids
  FROM ids GROUP BY request_id
)
SELECT t.request_id, coalesce(l.model_ids, CAST([] AS INTEGER[])) AS model_ids,
       CAST(coalesce(s.employed, 0) AS BIGINT) AS employed_count,
       CAST(coalesce(s.unemployed, 0) AS BIGINT) AS unemployed_count
FROM t LEFT JOIN lists l USING (request_id) LEFT JOIN sums s USING (request_id)
