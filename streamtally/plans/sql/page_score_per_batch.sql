WITH {{behavior}}
SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5) AS window_end, page_id,
       count(*) AS messages, sum(score) AS score
FROM scored GROUP BY ALL
