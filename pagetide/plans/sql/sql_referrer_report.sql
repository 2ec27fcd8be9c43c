WITH totals AS (
    SELECT page AS page_title, string_split(string_split(page_referrer, 'https://')[-1], '/')[1] AS referrer_host,
        source, medium, channel, count(*) FILTER (is_view) AS page_views, count(DISTINCT user_id) AS total_users,
        sum(seconds) / nullif(total_users, 0) AS duration, floor(duration / 60)::BIGINT AS whole_minutes
    FROM $hits_by_session_origin
    WHERE event_date IS NOT NULL
    GROUP BY page, referrer_host, source, medium, channel
)
SELECT * EXCLUDE (duration, whole_minutes),
    printf('%d:%02d', whole_minutes, round_even(duration - 60 * whole_minutes, 0)::INT) AS avg_engagement_duration
FROM totals
