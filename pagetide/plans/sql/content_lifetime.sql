SELECT page_title, max(total) AS page_views, min(event_date) AS first_date,
    first(event_date ORDER BY views DESC, event_date) AS peak_date, max(views) AS peak_views,
    (min(event_date) FILTER (2 * running_views >= total) - first_date)::INT AS days_to_half,
    (min(event_date) FILTER (10 * running_views >= 9 * total) - first_date)::INT AS days_to_ninety
FROM (SELECT *, page_views AS views, max(running_views) OVER (PARTITION BY page_title) AS total FROM $daily_page_views)
GROUP BY page_title
