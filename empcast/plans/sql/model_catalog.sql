-- Latest save per model name, whether its metadata is a JSON object, and its recorded shape.
SELECT model_name,
       CASE WHEN regexp_matches(model_name, '^rf_employment_model_[0-9]+$')
            THEN TRY_CAST(substr(model_name, 21) AS INTEGER) END AS model_id,
       saved_at,
       md IS NOT NULL AS readable,
       json_extract_string(md, '$.sparkVersion') AS spark_version,
       TRY_CAST(json_extract_string(md, '$.numTrees') AS INTEGER) AS num_trees,
       TRY_CAST(json_extract_string(md, '$.numFeatures') AS INTEGER) AS num_features,
       TRY_CAST(json_extract_string(md, '$.numClasses') AS INTEGER) AS num_classes
FROM (
  SELECT model_name, saved_at, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS md
  FROM (
    SELECT model_name, saved_at, CASE WHEN json_valid(metadata) THEN metadata END AS j
    FROM model_metadata
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC) = 1
  )
)
