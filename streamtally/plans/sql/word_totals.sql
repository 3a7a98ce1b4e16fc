WITH {{words}}
SELECT word, count(*) AS n FROM w_words GROUP BY word
