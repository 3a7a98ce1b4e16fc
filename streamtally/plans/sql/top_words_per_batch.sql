WITH {{words}}
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM w_batches QUALIFY rank <= 10
