WITH {{words}}
SELECT window_end, word, n FROM w_batches
