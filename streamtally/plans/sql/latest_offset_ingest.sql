WITH behavior_records AS (
  SELECT * FROM main.behavior_records UNION ALL SELECT * FROM main.word_records
), {{behavior}}, starts AS (
  SELECT topic, "partition", min("offset") AS first FROM b_txt
  WHERE ts >= TIMESTAMPTZ '2026-05-04 12:00:00+00' GROUP BY ALL
)
SELECT topic, "partition", "offset", ts, value FROM b_txt JOIN starts USING (topic, "partition") WHERE "offset" >= first
