SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", timestampType, key, value,
       ("timestamp" AT TIME ZONE 'UTC')::DATE AS date, hour("timestamp" AT TIME ZONE 'UTC')::INT AS hour
FROM (SELECT * FROM behavior_records UNION ALL SELECT * FROM word_records)
