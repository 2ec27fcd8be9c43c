SELECT page AS page_title, event_date, count(*) AS page_views, count(*) FILTER (seconds >= 10) AS engaged_views,
    engaged_views / page_views AS engaged_rate
FROM $dated_hits
WHERE is_view
GROUP BY page, event_date
