SELECT session_channel AS reported_channel, channel AS corrected_channel,
    sum(sessions)::BIGINT AS sessions, sum(page_views)::BIGINT AS page_views,
    sum(sessions) / nullif(sum(sum(sessions)) OVER (PARTITION BY session_channel), 0) AS session_share
FROM $corrected_session_report
GROUP BY session_channel, channel
