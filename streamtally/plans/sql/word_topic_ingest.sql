WITH {{words}}
SELECT topic, "partition", "offset", ts, value FROM w_txt
