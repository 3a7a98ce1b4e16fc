WITH {{socket}}
SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5) AS window_end, word, count(*) AS n FROM s_words GROUP BY ALL
