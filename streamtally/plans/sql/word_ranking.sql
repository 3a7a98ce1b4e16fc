WITH {{words}}, totals AS (SELECT word, count(*) AS n FROM w_words GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n FROM totals
