WITH {{socket}}, lines AS (
  SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5) AS window_end, count(*) AS lines FROM s_lists GROUP BY ALL
), words AS (
  SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5) AS window_end, count(*) AS words,
         count(DISTINCT word) AS distinct_words
  FROM s_words GROUP BY ALL
)
SELECT window_end, lines, coalesce(words, 0) AS words, coalesce(distinct_words, 0) AS distinct_words
FROM lines LEFT JOIN words USING (window_end)
