SELECT DISTINCT topic, "partition", "offset",
       to_timestamp((epoch_us("timestamp") // 5000000) * 5 + shift - 5) AS window_start,
       to_timestamp((epoch_us("timestamp") // 5000000 + 1) * 5 + shift) AS window_end
FROM word_records, (VALUES (0), (5)) s(shift)
