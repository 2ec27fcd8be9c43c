WITH visited AS (SELECT DISTINCT page, event_date, channel, true AS has_session FROM $hits_by_session_origin)
SELECT event_date, channel,
    CASE WHEN coalesce(channel, 'Unassigned') = 'Unassigned' THEN 'unassigned' WHEN has_session THEN 'kept'
         ELSE 'no_session' END AS fate,
    count(*) FILTER (event_name = 'downloadThankYou') AS downloads,
    count(*) FILTER (event_name = 'emailFormSubmit') AS form_submissions
FROM $hits_by_conversion_origin LEFT JOIN visited USING (page, event_date, channel)
WHERE event_name IN ('downloadThankYou', 'emailFormSubmit') AND page IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
