s_lists AS (
  SELECT "timestamp" AS ts, CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
                                 ELSE string_split(rtrim(value, ' '), ' ') END AS ws
  FROM socket_lines
), s_words AS (
  SELECT ts, unnest(ws) AS word FROM s_lists
)
