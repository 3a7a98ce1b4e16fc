WITH {{words}}
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, word FROM w_words
