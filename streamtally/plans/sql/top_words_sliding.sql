WITH {{socket}}, windows AS (
  SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5 + shift) AS window_end, word, count(*) AS n
  FROM s_words, (VALUES (0), (5)) s(shift) GROUP BY ALL
)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM windows QUALIFY rank <= 10
