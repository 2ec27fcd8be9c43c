SELECT page_title, full_page_url, count(*) AS page_views,
    row_number() OVER (ORDER BY page_title NULLS LAST, full_page_url NULLS LAST) AS position
FROM $dated_hits
WHERE is_view
GROUP BY page_title, full_page_url
