SELECT * EXCLUDE (raw_title, fetched)
FROM $join_page_snapshots
QUALIFY row_number() OVER (PARTITION BY page_title ORDER BY page_views DESC, page_url) = 1
