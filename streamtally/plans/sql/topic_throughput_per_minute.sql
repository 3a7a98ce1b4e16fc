WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp", key, value FROM behavior_records
  UNION ALL
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp", key, value FROM word_records
)
SELECT topic, to_timestamp((epoch_us("timestamp") // 60000000 + 1) * 60) AS window_end, count(*) AS records,
       sum(coalesce(octet_length(value), 0))::BIGINT AS bytes, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE key IS NOT NULL) AS keyed
FROM recs GROUP BY ALL
