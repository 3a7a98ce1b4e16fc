WITH recs AS (
  SELECT topic, "partition", "offset", "timestamp" FROM behavior_records
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM word_records
)
SELECT topic, "partition", "offset", count(*) AS copies, max("timestamp") AS "timestamp"
FROM recs GROUP BY ALL HAVING count(*) > 1
