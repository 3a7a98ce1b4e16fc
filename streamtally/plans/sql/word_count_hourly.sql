WITH {{words}}
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, word, count(*) AS n
FROM w_words GROUP BY ALL
