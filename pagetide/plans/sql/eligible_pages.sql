SELECT page_title AS raw_title, 'http://' || full_page_url AS page_url, page AS page_title, 'example.org' AS site,
    count(*) AS page_views
FROM $site_page_views AS views
GROUP BY views.page_title, full_page_url, page
HAVING count(*) >= 100
