-- Consecutive batches of 10,000 messages per partition by offset.
SELECT partition, "offset", CAST((row_number() OVER (PARTITION BY partition ORDER BY "offset") - 1) // 10000 + 1 AS INTEGER) AS batch_id
FROM (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value FROM survey_messages)
