WITH {{behavior}}, per AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, reason, count(*) AS records
  FROM b_class GROUP BY ALL
)
SELECT window_end, reason, records, records / sum(records) OVER (PARTITION BY window_end) AS share
FROM per QUALIFY reason IS NOT NULL
