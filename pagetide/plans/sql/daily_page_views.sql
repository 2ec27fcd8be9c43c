SELECT page AS page_title, event_date, count(*) AS page_views,
    (sum(count(*)) OVER (PARTITION BY page ORDER BY event_date))::BIGINT AS running_views
FROM $dated_hits
WHERE is_view AND page IS NOT NULL
GROUP BY page, event_date
