WITH {{behavior}}, parts AS (
  SELECT page_id, score, 0.5::DOUBLE * clicks::DOUBLE + stay_minutes::DOUBLE + like_flag::DOUBLE AS trial FROM scored
  UNION ALL SELECT page_id, score, score FROM initial_totals
), totals AS (
  SELECT page_id, sum(score) AS score, sum(trial) AS trial_score FROM parts GROUP BY page_id
), ranks AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, page_id) AS INTEGER) AS rank,
         CAST(row_number() OVER (ORDER BY trial_score DESC, page_id) AS INTEGER) AS trial_rank
  FROM totals
)
SELECT page_id, score, rank, trial_score, trial_rank, rank - trial_rank AS rank_change FROM ranks
