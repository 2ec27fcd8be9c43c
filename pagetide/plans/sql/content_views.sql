SELECT * FROM $hits_by_session_origin WHERE is_view AND page NOT IN ('', '(not set)', 'Page not found')
