WITH recs AS (
  SELECT topic, "partition", "offset", "timestamp" FROM behavior_records
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM word_records
)
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset, max("offset") + 1 AS next_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing, max("timestamp") AS last_ts
FROM recs GROUP BY ALL
