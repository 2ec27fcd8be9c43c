SELECT page AS page_title, event_date, channel, sum(sessions)::BIGINT AS sessions
FROM $corrected_session_report
GROUP BY ALL
