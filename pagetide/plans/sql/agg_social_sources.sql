SELECT page AS page_title, event_date, source, sum(sessions)::BIGINT AS sessions, sum(page_views)::BIGINT AS page_views,
    'example.org' AS site
FROM $corrected_session_report
WHERE medium = 'social'
GROUP BY page, event_date, source
