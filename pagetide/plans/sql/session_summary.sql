SELECT session_id, first(user_id ORDER BY event_ts, event_id) FILTER (user_id IS NOT NULL) AS user_id,
    min(event_ts) AS started_ts, max(event_ts) AS ended_ts,
    first(device ORDER BY event_ts, event_id) AS device, first(channel ORDER BY event_ts, event_id) AS channel,
    first(page ORDER BY event_ts, event_id) FILTER (is_view) AS landing_page,
    last(page ORDER BY event_ts, event_id) FILTER (is_view) AS exit_page,
    count(*) FILTER (is_view) AS page_views, sum(seconds)::BIGINT AS engagement_seconds,
    count(*) FILTER (is_goal) AS conversions
FROM $hits_by_session_origin
WHERE session_id IS NOT NULL
GROUP BY session_id
