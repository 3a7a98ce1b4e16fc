WITH {{behavior}}
SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5 + shift) AS window_end, page_id, sum(score) AS score
FROM scored, (VALUES (0), (5)) s(shift) GROUP BY ALL
