-- Partitions 0-39 read from offset 1000 x partition; the others have nothing committed.
SELECT partition, "offset", "timestamp", value
FROM (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value FROM survey_messages)
WHERE partition < 40 AND "offset" >= 1000 * partition
