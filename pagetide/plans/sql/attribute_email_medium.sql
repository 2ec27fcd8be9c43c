SELECT DISTINCT session_source, session_medium, session_channel, page_referrer, medium
FROM $hits_by_session_origin
WHERE medium = 'email'
