SELECT DISTINCT topic, "partition", "offset",
       to_timestamp((epoch_us("timestamp") // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us("timestamp") // 5000000 + 1) * 5) AS window_end
FROM behavior_records
