SELECT page_title, event_date, count(*) FILTER (is_view) AS page_views, count(DISTINCT user_id) AS total_users,
    sum(seconds)::BIGINT AS engagement_seconds, sum(seconds) / nullif(total_users, 0) AS engagement_duration
FROM $dated_hits
GROUP BY page_title, event_date
