SELECT page AS page_title, event_date, count(*) FILTER (is_view) AS page_views, count(DISTINCT user_id) AS total_users,
    sum(seconds) / nullif(total_users, 0) AS engagement_duration
FROM $dated_hits
WHERE page IS NOT NULL
GROUP BY page, event_date
