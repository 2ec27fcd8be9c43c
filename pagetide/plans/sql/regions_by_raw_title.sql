SELECT page_title, page, event_date, region, country, count(*) AS region_page_views
FROM $dated_hits
WHERE is_view
GROUP BY ALL
HAVING count(*) >= 5
