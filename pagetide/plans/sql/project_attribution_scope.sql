SELECT 'session' AS scope, row_id, pulled_ts, page_title, event_date, session_source AS source,
    session_medium AS medium, page_referrer, session_channel AS channel, sessions, page_views,
    NULL::DOUBLE AS form_submissions, NULL::DOUBLE AS downloads
FROM session_export
UNION ALL
SELECT 'conversion', row_id, pulled_ts, page_title, event_date, conv_source, conv_medium,
    page_referrer, conv_channel, NULL, NULL, form_submissions, downloads
FROM conversion_export
