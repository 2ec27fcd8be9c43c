SELECT event_id, event_date, event_name, page AS page_title, source, medium, channel, event_date IS NULL AS quarantined
FROM $hits_by_session_origin
