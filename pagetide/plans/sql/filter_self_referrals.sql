SELECT page_title, event_date, session_source, page_referrer, count(DISTINCT session_id) AS sessions
FROM $dated_hits
WHERE session_medium = 'referral' AND string_split(string_split(page_referrer, 'https://')[-1], '/')[1] <> 'example.org'
GROUP BY ALL
