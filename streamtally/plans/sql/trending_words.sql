WITH {{words}}, hourly AS (
  SELECT epoch_us(ts) // 3600000000 + 1 AS h, word, count(*) AS n FROM w_words GROUP BY ALL
), means AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY word ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            / nullif(h - (SELECT min(h) FROM hourly), 0)::DOUBLE AS usual
  FROM hourly
), surges AS (
  SELECT *, round((n - usual) / sqrt(usual + 1), 9) AS surge FROM means
)
SELECT to_timestamp(h * 3600) AS window_end,
       CAST(row_number() OVER (PARTITION BY h ORDER BY surge DESC, word) AS INTEGER) AS rank, word, n, usual, surge
FROM surges WHERE surge > 0 QUALIFY rank <= 10
