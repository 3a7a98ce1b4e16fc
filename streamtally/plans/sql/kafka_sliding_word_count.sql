WITH {{words}}
SELECT window_end + to_seconds(shift) AS window_end, word, sum(n)::BIGINT AS n
FROM w_batches, (VALUES (0), (5)) s(shift) GROUP BY ALL
