WITH w_rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "timestamp" AS ts, value AS raw FROM word_records
), flags AS (
  SELECT 'socket' AS source, "timestamp" AS ts, value, FALSE AS bad FROM socket_lines
  UNION ALL
  SELECT 'topic', ts, {{utf8_raw}}, raw IS NOT NULL AND TRY(decode(raw)) IS NULL FROM w_rec
)
SELECT source, to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, count(*) AS lines,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value = '') AS empty,
       count(*) FILTER (WHERE value <> '' AND regexp_full_match(value, '[ \t]+')) AS blank,
       count(*) FILTER (WHERE contains(value, chr(13))) AS with_cr,
       count(*) FILTER (WHERE contains(value, chr(9))) AS with_tab,
       count(*) FILTER (WHERE length(value) > 1000) AS long,
       count(*) FILTER (WHERE bad) AS undecodable
FROM flags GROUP BY ALL
