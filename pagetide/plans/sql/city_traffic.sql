SELECT country, region, city, session_source, count(*) FILTER (is_view) AS page_views,
    count(DISTINCT user_id) AS total_users,
    sum(seconds)::BIGINT AS engagement_seconds
FROM $dated_hits
GROUP BY ALL
