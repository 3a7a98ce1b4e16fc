WITH recs AS (
  SELECT topic, "partition", "offset" FROM behavior_records UNION ALL SELECT topic, "partition", "offset" FROM word_records
), offsets AS (
  SELECT topic, "partition", "offset", count(*) - 1 AS copies FROM recs GROUP BY ALL
), runs AS (
  SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM offsets
), ranges AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, CAST(sum(copies) AS BIGINT) AS copies
  FROM runs GROUP BY topic, "partition", run
)
SELECT *, coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1, 0) AS missing_before
FROM ranges
