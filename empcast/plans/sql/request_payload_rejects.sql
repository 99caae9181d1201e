-- Requests whose body is not a JSON object, with the reason.
SELECT request_id, route, reason
FROM (
  SELECT request_id, route,
         CASE WHEN regexp_replace(payload, '\s', '', 'g') = '' THEN 'empty'
              WHEN NOT json_valid(payload) THEN 'not_json'
              WHEN json_type(payload) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM (SELECT DISTINCT ON (request_id) * FROM prediction_requests)
)
WHERE reason IS NOT NULL
