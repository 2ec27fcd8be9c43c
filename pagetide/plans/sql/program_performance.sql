SELECT date_trunc('week', event_date)::DATE AS week_start, program, page_type, count(DISTINCT page_url) AS pages,
    count(*) FILTER (is_view) AS page_views, count(DISTINCT user_id) AS total_users,
    count(*) FILTER (event_name = 'downloadThankYou') AS downloads,
    sum(seconds) / nullif(total_users, 0) AS engagement_duration
FROM $dated_hits JOIN $page_schema_metadata ON page_url = 'http://' || full_page_url
GROUP BY 1, 2, 3
