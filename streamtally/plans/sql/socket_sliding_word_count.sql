WITH {{socket}}
SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5 + shift) AS window_end, word, count(*) AS n
FROM s_words, (VALUES (0), (5)) s(shift) GROUP BY ALL
