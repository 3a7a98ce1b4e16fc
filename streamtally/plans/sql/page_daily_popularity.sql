WITH {{behavior}}
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, page_id, count(*) AS messages, sum(score) AS score
FROM scored GROUP BY ALL
