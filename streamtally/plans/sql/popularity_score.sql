WITH {{behavior}}
SELECT topic, "partition", "offset", page_id, score FROM scored
