SELECT page_title, event_date, source, sessions, page_views FROM $corrected_session_report WHERE medium = 'social'
