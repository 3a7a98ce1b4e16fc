WITH {{behavior}}, windows AS (
  SELECT to_timestamp((epoch_us(ts) // 5000000 + 1) * 5 + shift) AS window_end, page_id, sum(score) AS score
  FROM scored, (VALUES (0), (5)) s(shift) GROUP BY ALL
)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, page_id) AS INTEGER) AS rank,
       page_id, score
FROM windows QUALIFY rank <= 5
