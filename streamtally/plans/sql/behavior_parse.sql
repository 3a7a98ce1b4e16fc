WITH {{behavior}}
SELECT topic, "partition", "offset", ts, page_id, clicks, stay_minutes, like_flag FROM behavior
