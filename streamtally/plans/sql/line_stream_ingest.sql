SELECT "timestamp" AS ts, value FROM socket_lines
