SELECT page_title, event_date, session_source, session_medium, page_referrer, session_channel,
    count(DISTINCT session_id) AS sessions, count(*) FILTER (is_view) AS page_views
FROM $dated_hits
GROUP BY ALL
