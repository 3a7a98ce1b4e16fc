WITH {{behavior}}, steps AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS begins
  FROM scored WINDOW w AS (PARTITION BY page_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY page_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS nth FROM steps
)
SELECT page_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS messages, sum(score) AS score
FROM numbered GROUP BY page_id, nth
