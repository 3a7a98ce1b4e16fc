WITH behavior_records AS (
  SELECT * FROM main.behavior_records UNION ALL SELECT * FROM main.word_records
), {{behavior}}
SELECT topic, "partition", "offset", ts, value,
       CASE WHEN value IS NULL THEN 'tombstone' WHEN reason IS NULL THEN 'behavior'
            WHEN len(value) - len(replace(value, '|', '')) >= 3 THEN 'malformed' ELSE 'text' END AS route
FROM b_class
