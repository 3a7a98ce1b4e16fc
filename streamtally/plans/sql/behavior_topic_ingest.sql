WITH {{behavior}}
SELECT topic, "partition", "offset", ts, value FROM b_txt
