WITH stored AS (
    (SELECT DISTINCT * FROM hits) UNION ALL (SELECT DISTINCT * FROM archived_hits)
), judged AS (
    SELECT *, if(user_id IS NULL, event_ts, max(event_ts) OVER (PARTITION BY user_id)) < DATE '2024-01-10' AS erased
    FROM stored
)
SELECT event_date, count(DISTINCT user_id) AS users_before, count(DISTINCT session_id) AS sessions_before,
    count(*) FILTER (erased AND (user_id IS NOT NULL OR session_id IS NOT NULL)) AS changed_hits,
    count(*) AS hit_count,
    count(DISTINCT user_id) FILTER (NOT erased) AS users_after,
    count(DISTINCT session_id) FILTER (NOT erased) AS sessions_after
FROM judged
GROUP BY event_date
