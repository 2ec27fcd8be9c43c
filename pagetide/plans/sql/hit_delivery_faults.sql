SELECT received_ts::DATE AS received_date, count(DISTINCT event_id) AS hit_count,
    count(*) - hit_count AS surplus_copies,
    count(DISTINCT event_id) FILTER (event_date IS NULL) AS undated_hits,
    count(DISTINCT event_id) FILTER (received_ts::DATE > event_date) AS late_hits,
    count(DISTINCT event_id) FILTER (received_ts < event_ts) AS early_hits,
    count(DISTINCT event_id) FILTER (user_id IS NULL) AS without_user,
    count(DISTINCT event_id) FILTER (session_id IS NULL) AS without_session,
    count(DISTINCT event_id) FILTER (coalesce(page_title, '') IN ('', '(not set)')) AS without_title,
    count(DISTINCT event_id) FILTER (engagement_seconds < 0) AS negative_seconds
FROM hits
GROUP BY 1
