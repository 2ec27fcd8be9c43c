WITH candidates AS (SELECT * REPLACE (replace(page_title, ' - Example', '') AS page_title) FROM $page_catalog)
SELECT page_title, page_url, page_type, icon
FROM candidates AS c
WHERE NOT EXISTS (SELECT 1 FROM dim_pages AS d WHERE d.page_title IS NOT DISTINCT FROM c.page_title)
QUALIFY row_number() OVER (PARTITION BY page_title ORDER BY page_views DESC, page_url) = 1
