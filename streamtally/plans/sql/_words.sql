w_rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", "timestamp" AS ts, value AS raw
  FROM word_records
), w_txt AS (
  SELECT topic, "partition", "offset", ts, {{utf8_raw}} AS value FROM w_rec
), w_lists AS (
  SELECT *, CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END AS ws
  FROM w_txt WHERE value IS NOT NULL
), w_words AS (
  SELECT topic, "partition", "offset", ts, unnest(ws) AS word, generate_subscripts(ws, 1) - 1 AS pos
  FROM w_lists
), w_batches AS (
  SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5) AS window_end, word, count(*) AS n
  FROM w_words GROUP BY ALL
)
