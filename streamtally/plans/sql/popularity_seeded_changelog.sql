WITH {{behavior}}, batches AS (
  SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5) AS window_end, page_id, sum(score) AS score
  FROM scored GROUP BY ALL
)
SELECT b.window_end, b.page_id,
       coalesce(s.score, 0) + sum(b.score) OVER (PARTITION BY b.page_id ORDER BY b.window_end) AS score
FROM batches b LEFT JOIN initial_totals s USING (page_id)
