-- The pages of the enclosing statement's table `seeds`, as their snapshots describe them.
SELECT if(fetched, title, page_title) AS page_title, page_url, site, page_views, program,
    if(fetched, metadata, '') AS metadata, coalesce(page_type, '') AS page_type, coalesce(icon, 5) AS icon,
    raw_title, coalesce(fetched, false) AS fetched
FROM seeds
LEFT JOIN $html_titles USING (page_url)
LEFT JOIN $page_schema_metadata USING (page_url)
