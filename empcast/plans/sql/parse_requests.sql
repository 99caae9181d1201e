-- Each request once, whether its body is a JSON object, and its sorted top-level keys.
SELECT request_id, received_at, route, path_model_id, coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS is_object,
       CASE WHEN coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) THEN list_sort(json_keys(payload)) END AS keys
FROM (SELECT DISTINCT ON (request_id) request_id, received_at, route, path_model_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM prediction_requests)
