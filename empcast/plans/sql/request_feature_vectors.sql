-- The twelve-slot request vector: seven flags, four numbers and the skill count, or 'Invalid input'.
SELECT request_id,
       CASE WHEN ok THEN v END AS features,
       CASE WHEN NOT ok THEN 'Invalid input' END AS error
FROM (
  SELECT request_id, v, list_bool_and(list_transform(v, lambda x: x IS NOT NULL)) AS ok
  FROM (
    SELECT request_id, [
      CAST((CASE WHEN json_type(payload, '$.age') IS NULL THEN 0 WHEN coalesce(json_type(payload, '$.age') = 'VARCHAR' AND json_extract_string(payload, '$.age') = '<35', false) THEN 0 ELSE 1 END) AS DOUBLE),
      CAST((CASE WHEN coalesce(json_type(payload, '$.accessibility') = 'VARCHAR' AND json_extract_string(payload, '$.accessibility') = 'Yes', false) THEN 1 ELSE 0 END) AS DOUBLE),
      CAST((CASE WHEN json_type(payload, '$.edlevel') IS NULL THEN 0 WHEN coalesce(json_type(payload, '$.edlevel') = 'VARCHAR' AND json_extract_string(payload, '$.edlevel') = 'Undergraduate', false) THEN 0 ELSE 1 END) AS DOUBLE),
      CAST((CASE WHEN json_type(payload, '$.employment') IS NULL THEN 1 WHEN json_type(payload, '$.employment') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(payload, '$.employment') AS DOUBLE) = 1 THEN 1 WHEN json_type(payload, '$.employment') = 'BOOLEAN' AND json_extract_string(payload, '$.employment') = 'true' THEN 1 ELSE 0 END) AS DOUBLE),
      CAST((CASE WHEN json_type(payload, '$.gender') IS NULL THEN 1 WHEN coalesce(json_type(payload, '$.gender') = 'VARCHAR' AND json_extract_string(payload, '$.gender') = 'Man', false) THEN 1 ELSE 0 END) AS DOUBLE),
      CAST((CASE WHEN coalesce(json_type(payload, '$.mentalhealth') = 'VARCHAR' AND json_extract_string(payload, '$.mentalhealth') = 'Yes', false) THEN 1 ELSE 0 END) AS DOUBLE),
      CAST((CASE WHEN json_type(payload, '$.mainbranch') IS NULL THEN 1 WHEN coalesce(json_type(payload, '$.mainbranch') = 'VARCHAR' AND json_extract_string(payload, '$.mainbranch') = 'Dev', false) THEN 1 ELSE 0 END) AS DOUBLE),
      CASE WHEN json_type(payload, '$.yearscode') IS NULL THEN 0.0 WHEN json_type(payload, '$.yearscode') = 'NULL' THEN CAST('NaN' AS DOUBLE) WHEN json_type(payload, '$.yearscode') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(payload, '$.yearscode') AS DOUBLE) WHEN json_type(payload, '$.yearscode') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$.yearscode') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(payload, '$.yearscode') = 'VARCHAR' AND regexp_matches(json_extract_string(payload, '$.yearscode'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(json_extract_string(payload, '$.yearscode')) AS DOUBLE) END,
      CASE WHEN json_type(payload, '$.yearscodepro') IS NULL THEN 0.0 WHEN json_type(payload, '$.yearscodepro') = 'NULL' THEN CAST('NaN' AS DOUBLE) WHEN json_type(payload, '$.yearscodepro') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(payload, '$.yearscodepro') AS DOUBLE) WHEN json_type(payload, '$.yearscodepro') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$.yearscodepro') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(payload, '$.yearscodepro') = 'VARCHAR' AND regexp_matches(json_extract_string(payload, '$.yearscodepro'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(json_extract_string(payload, '$.yearscodepro')) AS DOUBLE) END,
      CASE WHEN json_type(payload, '$.previoussalary') IS NULL THEN 0.0 WHEN json_type(payload, '$.previoussalary') = 'NULL' THEN CAST('NaN' AS DOUBLE) WHEN json_type(payload, '$.previoussalary') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(payload, '$.previoussalary') AS DOUBLE) WHEN json_type(payload, '$.previoussalary') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$.previoussalary') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(payload, '$.previoussalary') = 'VARCHAR' AND regexp_matches(json_extract_string(payload, '$.previoussalary'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(json_extract_string(payload, '$.previoussalary')) AS DOUBLE) END,
      CASE WHEN json_type(payload, '$.haveworkedwith') IS NULL THEN 1.0 WHEN json_type(payload, '$.haveworkedwith') = 'VARCHAR' THEN CAST(len(string_split(json_extract_string(payload, '$.haveworkedwith'), ';')) AS DOUBLE) END,
      CASE WHEN json_type(payload, '$.computerskills') IS NULL THEN 0.0 WHEN json_type(payload, '$.computerskills') = 'NULL' THEN CAST('NaN' AS DOUBLE) WHEN json_type(payload, '$.computerskills') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(payload, '$.computerskills') AS DOUBLE) WHEN json_type(payload, '$.computerskills') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$.computerskills') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(payload, '$.computerskills') = 'VARCHAR' AND regexp_matches(json_extract_string(payload, '$.computerskills'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(json_extract_string(payload, '$.computerskills')) AS DOUBLE) END
    ] AS v
    FROM (SELECT * FROM (SELECT DISTINCT ON (request_id) request_id, received_at, route, path_model_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM prediction_requests) WHERE route IN ('predict-employed', 'predict-multi-models') AND coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false))
  )
)
