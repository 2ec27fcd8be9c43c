SELECT landing_page, channel, count(*) AS sessions,
    count(*) FILTER (page_views = 1 AND engagement_seconds < 10 AND conversions = 0) AS bounced_sessions,
    count(*) FILTER (conversions > 0) AS converting_sessions,
    bounced_sessions / sessions AS bounce_rate, converting_sessions / sessions AS conversion_rate,
    avg(page_views) AS views_per_session
FROM $session_summary
WHERE page_views > 0
GROUP BY landing_page, channel
