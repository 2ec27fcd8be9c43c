SELECT * FROM $dated_hits
WHERE is_view AND regexp_matches(full_page_url, '(?s)example.org')
    AND NOT regexp_matches(full_page_url, '(?s)example.org/people')
    AND page_title NOT IN ('', '(not set)', 'Page not found - Example')
