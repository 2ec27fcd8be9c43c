SELECT page_url,
    list_filter(regexp_extract_all(html, '(?is)<!--.*?(?:-->|\z)|<script(?:\s[^>]*)?>(.*?)(?:</script\s*>|\z)', 1),
                lambda script: script LIKE '%schema_org%')[2] AS block
FROM page_snapshots
WHERE html IS NOT NULL
