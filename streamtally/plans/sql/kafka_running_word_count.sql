WITH {{words}}
SELECT window_end, word, sum(n) OVER (PARTITION BY word ORDER BY window_end)::BIGINT AS n FROM w_batches
