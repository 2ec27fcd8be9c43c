SELECT page_title AS raw_title, 'http://' || full_page_url AS page_url,
    replace(page_title, ' - Example', '') AS page_title, 'example.org' AS site, page_views
FROM $sort_by_title
