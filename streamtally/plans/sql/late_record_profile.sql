WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM behavior_records
), prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM recs
)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(m) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM prior WHERE "timestamp" < m
