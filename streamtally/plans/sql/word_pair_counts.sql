WITH {{words}}
SELECT a.word, b.word AS next_word, count(*) AS n
FROM w_words a JOIN w_words b ON a.topic = b.topic AND a."partition" = b."partition" AND a."offset" = b."offset" AND b.pos = a.pos + 1
GROUP BY ALL
