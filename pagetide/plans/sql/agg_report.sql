SELECT page_title, event_date, conv_source, conv_medium, page_referrer, conv_channel,
    count(*) FILTER (event_name = 'emailFormSubmit') AS form_submissions,
    count(*) FILTER (event_name = 'downloadThankYou') AS downloads
FROM $dated_hits
GROUP BY ALL
