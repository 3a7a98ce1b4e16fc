WITH {{behavior}}, hours AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, page_id, sum(score) AS score
  FROM scored GROUP BY ALL
)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, page_id) AS INTEGER) AS rank,
       page_id, score
FROM hours QUALIFY rank <= 5
