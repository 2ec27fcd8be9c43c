SELECT page_url,
    nullif(regexp_extract(block, 'articleSection":"([^"]+)"', 1), '') AS program,
    string_split(string_split(block, 'keywords":[')[-1], ']')[1] AS metadata,
    CASE WHEN metadata ILIKE '%article%' THEN 'Article' WHEN metadata ILIKE '%report%' THEN 'Report'
         ELSE '' END AS page_type,
    CASE page_type WHEN 'Article' THEN 4 WHEN 'Report' THEN 1 ELSE 5 END AS icon
FROM $html_schema_block
