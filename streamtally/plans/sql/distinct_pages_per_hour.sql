WITH {{behavior}}
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, count(DISTINCT page_id) AS pages
FROM behavior GROUP BY ALL
