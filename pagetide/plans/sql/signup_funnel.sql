WITH steps AS (
    SELECT session_id, string_agg(event_name, ' ' ORDER BY event_ts, event_id) AS path
    FROM $unique_hits
    WHERE event_name IN ('page_view', 'form_start', 'emailFormSubmit')
    GROUP BY session_id
)
SELECT channel, device, count(*) AS sessions, count(*) FILTER (path LIKE '%page_view%') AS viewed,
    count(*) FILTER (path LIKE '%page_view%form_start%') AS started,
    count(*) FILTER (path LIKE '%page_view%form_start%emailFormSubmit%') AS submitted,
    submitted / nullif(started, 0) AS completion_rate
FROM $session_summary LEFT JOIN steps USING (session_id)
GROUP BY channel, device
