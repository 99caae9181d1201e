-- The messages of each partition's first three count-or-time batches.
WITH RECURSIVE m AS (
  SELECT partition, "offset", epoch_us("timestamp") AS t,
         row_number() OVER (PARTITION BY partition ORDER BY "offset") AS rn
  FROM (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value FROM survey_messages)
), r AS (
  SELECT partition, "offset", rn, t, 1 AS batch_id, 1 AS cnt, t AS last_close,
         (1 >= 10000 OR t - t >= 10000000) AS closes_batch
  FROM m WHERE rn = 1
  UNION ALL
  SELECT m.partition, m."offset", m.rn, m.t,
         CASE WHEN r.closes_batch THEN r.batch_id + 1 ELSE r.batch_id END,
         CASE WHEN r.closes_batch THEN 1 ELSE r.cnt + 1 END,
         CASE WHEN r.closes_batch THEN r.t ELSE r.last_close END,
         (CASE WHEN r.closes_batch THEN 1 ELSE r.cnt + 1 END) >= 10000
           OR m.t - (CASE WHEN r.closes_batch THEN r.t ELSE r.last_close END) >= 10000000
  FROM r JOIN m ON m.partition = r.partition AND m.rn = r.rn + 1
)
SELECT partition, "offset", CAST(batch_id AS INTEGER) AS batch_id, closes_batch FROM r WHERE batch_id <= 3
