WITH {{behavior}}
SELECT topic, "partition", "offset", ts, value, reason FROM b_class WHERE reason IS NOT NULL
