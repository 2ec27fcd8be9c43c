SELECT *, false AS is_new FROM dim_pages
UNION ALL
SELECT (SELECT coalesce(max(page_id), 0) FROM dim_pages) + row_number() OVER (ORDER BY page_title NULLS FIRST), *, true
FROM $join_anti_new_pages
