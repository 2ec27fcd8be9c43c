WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE
        AS starts_visit
    FROM $timely_hits
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(event_ts) AS started_ts, max(event_ts) AS ended_ts, count(*) AS hit_count,
    count(*) FILTER (is_view) AS page_views, sum(seconds)::BIGINT AS engagement_seconds
FROM (SELECT *, count(*) FILTER (starts_visit) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM marked)
GROUP BY user_id, visit
