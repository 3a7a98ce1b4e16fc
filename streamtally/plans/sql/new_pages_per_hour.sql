WITH {{behavior}}
SELECT page_id, min(ts) AS first_seen, to_timestamp((epoch_us(min(ts)) // 3600000000 + 1) * 3600) AS window_end,
       count(*) AS messages
FROM behavior WHERE page_id NOT IN (SELECT page_id FROM initial_totals)
GROUP BY page_id
