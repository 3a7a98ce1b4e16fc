WITH {{behavior}}
SELECT page_id, count(*) AS messages, sum(clicks::DOUBLE) AS clicks, sum(stay_minutes::DOUBLE) AS stay_minutes,
       count(*) FILTER (WHERE like_flag = 1) AS likes, count(*) FILTER (WHERE like_flag = -1) AS dislikes,
       sum(score) AS score, min(ts) AS first_ts, max(ts) AS last_ts
FROM scored GROUP BY page_id
