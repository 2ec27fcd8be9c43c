SELECT DISTINCT page AS page_title, event_date, page || '_' || event_date AS uid FROM $dated_hits
