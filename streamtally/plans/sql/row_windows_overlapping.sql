WITH numbered AS (
  SELECT series_id, item, row_number() OVER (PARTITION BY series_id ORDER BY pos, item) - 1 AS i FROM series_points
), sizes AS (
  SELECT series_id, count(*) AS len FROM series_points GROUP BY series_id
)
SELECT n.series_id, w AS window_no, string_agg(n.item::VARCHAR, ',' ORDER BY n.i) AS items
FROM numbered n JOIN sizes s USING (series_id), range(0, 4) r(d), LATERAL (SELECT n.i - r.d AS w) x
WHERE w >= 0 AND (w = 0 OR w <= s.len - 4)
GROUP BY ALL
