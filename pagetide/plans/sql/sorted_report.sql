SELECT row_id, row_number() OVER (ORDER BY page_title NULLS LAST, row_id) AS position, page_title, event_date, sessions
FROM session_export
