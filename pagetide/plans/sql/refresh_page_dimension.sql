SELECT page_id, page_title, page_url, coalesce(m.page_type, d.page_type) AS page_type, coalesce(m.icon, d.icon) AS icon,
    d.page_type AS old_page_type,
    CASE WHEN m.icon IS NULL THEN 'not_fetched' WHEN m.page_type = d.page_type AND m.icon = d.icon THEN 'unchanged'
         ELSE 'updated' END AS action
FROM dim_pages AS d LEFT JOIN $page_schema_metadata AS m USING (page_url)
