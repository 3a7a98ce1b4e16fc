b_rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", "timestamp" AS ts, key, value AS raw
  FROM behavior_records
), b_txt AS (
  SELECT *, {{utf8_raw}} AS value FROM b_rec
), b_fields AS (
  SELECT *, string_split(value, '|') AS f FROM b_txt
), b_nums AS (
  SELECT *,
    [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
          THEN TRY_CAST(regexp_replace(t, '[fFdD]$', '') AS FLOAT) END
     FOR t IN [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN f[2:4]]] AS nums
  FROM b_fields
), b_class AS (
  SELECT topic, "partition", "offset", ts, key, raw, value, f[1] AS page_id,
         nums[1] AS clicks, nums[2] AS stay_minutes, nums[3] AS like_flag,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN len(f) < 4 THEN 'too_few_fields'
              WHEN len(list_filter(nums, lambda n: n IS NOT NULL AND NOT isinf(n))) < 3 THEN 'bad_number'
         END AS reason
  FROM b_nums
), behavior AS (
  SELECT topic, "partition", "offset", ts, page_id, clicks, stay_minutes, like_flag
  FROM b_class WHERE reason IS NULL
), scored AS (
  SELECT *, 0.8::DOUBLE * clicks::DOUBLE + 0.8::DOUBLE * stay_minutes::DOUBLE + like_flag::DOUBLE AS score
  FROM behavior
), seeded AS (
  SELECT page_id, sum(score) AS score
  FROM (SELECT page_id, score FROM scored UNION ALL SELECT page_id, score FROM initial_totals)
  GROUP BY page_id
)
