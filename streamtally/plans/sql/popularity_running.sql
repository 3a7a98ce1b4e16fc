WITH {{behavior}}, batches AS (
  SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5) AS window_end, page_id, sum(score) AS score
  FROM scored GROUP BY ALL
)
SELECT window_end, page_id, sum(score) OVER (PARTITION BY page_id ORDER BY window_end) AS score
FROM batches
