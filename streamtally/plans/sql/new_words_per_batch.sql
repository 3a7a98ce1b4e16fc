WITH {{words}}
SELECT word, window_end, n FROM w_batches QUALIFY row_number() OVER (PARTITION BY word ORDER BY window_end) = 1
