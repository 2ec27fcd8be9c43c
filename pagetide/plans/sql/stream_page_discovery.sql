SELECT page_title AS raw_title, 'http://' || full_page_url AS page_url, received_ts AS reached_ts,
    NOT coalesce(page IN (SELECT d.page_title FROM dim_pages AS d), false) AS is_new
FROM $site_page_views
QUALIFY row_number() OVER (PARTITION BY page_title, full_page_url ORDER BY received_ts) = 100
