WITH {{behavior}}
SELECT page_id, sum(score) AS score, max(updated_at) AS updated_at
FROM (SELECT page_id, score, to_timestamp((epoch_us(ts) // 5000000 + 1) * 5) AS updated_at FROM scored
      UNION ALL SELECT page_id, score, NULL FROM initial_totals)
GROUP BY page_id
