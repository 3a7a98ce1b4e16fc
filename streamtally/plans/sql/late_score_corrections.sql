WITH {{behavior}}, timed AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS arrival,
         to_timestamp((epoch_us(ts) // 5000000 + 1) * 5) AS window_end
  FROM b_class
)
SELECT t.window_end, s.page_id, count(*) FILTER (arrival >= window_end) AS late_messages,
       coalesce(sum(score) FILTER (arrival < window_end), 0) AS published, sum(score) AS corrected
FROM timed t JOIN scored s USING (topic, "partition", "offset")
GROUP BY ALL HAVING late_messages > 0
