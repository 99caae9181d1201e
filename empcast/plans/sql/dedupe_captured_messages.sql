-- One row per (partition, offset).
SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value FROM survey_messages
