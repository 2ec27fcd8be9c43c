SELECT page AS page_title, event_date, channel, count(*) FILTER (event_name = 'downloadThankYou') AS downloads,
    count(*) FILTER (event_name = 'emailFormSubmit') AS form_submissions
FROM $hits_by_conversion_origin
WHERE event_date IS NOT NULL
GROUP BY ALL
