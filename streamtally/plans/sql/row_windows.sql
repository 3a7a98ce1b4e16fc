WITH numbered AS (
  SELECT series_id, item, row_number() OVER (PARTITION BY series_id ORDER BY pos, item) - 1 AS i FROM series_points
)
SELECT series_id, i // 2 AS window_no, string_agg(item::VARCHAR, ',' ORDER BY i) AS items
FROM numbered GROUP BY ALL
