SELECT page_id, page_title FROM dim_pages
