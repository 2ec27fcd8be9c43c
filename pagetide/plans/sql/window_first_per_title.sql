SELECT * EXCLUDE (raw_title)
FROM $project_page_seed
QUALIFY row_number() OVER (PARTITION BY page_title ORDER BY page_views DESC, page_url NULLS FIRST) = 1
