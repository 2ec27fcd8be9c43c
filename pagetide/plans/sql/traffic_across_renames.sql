WITH history AS $page_title_history,
daily AS (
    SELECT 'http://' || full_page_url AS page_url, event_date,
        count(*) FILTER (is_view) AS page_views, count(DISTINCT user_id) AS total_users
    FROM $dated_hits
    GROUP BY ALL
), identities AS (
    SELECT history.page_url, arg_max(page_title, version) AS current_title,
        any_value(page_id ORDER BY version, page_id) AS page_id
    FROM history LEFT JOIN dim_pages USING (page_title)
    GROUP BY ALL
)
SELECT daily.page_url, event_date, version, page_title, current_title, page_id, page_views, total_users
FROM daily
JOIN identities USING (page_url)
LEFT JOIN history
    ON history.page_url = daily.page_url AND event_date >= valid_from AND event_date < coalesce(valid_to, 'infinity')
