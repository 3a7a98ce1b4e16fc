WITH {{behavior}}, totals AS (
  SELECT page_id, sum(score) AS score
  FROM (SELECT page_id, score FROM scored WHERE ts < TIMESTAMPTZ '2026-05-04 12:00:00+00'
        UNION ALL SELECT page_id, score FROM initial_totals)
  GROUP BY page_id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, page_id) AS INTEGER) AS rank, page_id, score
FROM totals ORDER BY score DESC, page_id LIMIT 5
