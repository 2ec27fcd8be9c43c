WITH visible AS (
    SELECT page_url, regexp_replace(html, '(?is)<!--.*?(-->|\z)|<script[\s/>].*?(</script\s*>|\z)', '', 'g') AS markup
    FROM page_snapshots
), heads AS (
    SELECT page_url, regexp_replace(markup, '(?is)<(/head|body)[\s/>].*', '') AS head FROM visible
)
SELECT page_url, head IS NOT NULL AS fetched,
    regexp_extract_all(head, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1)[1] AS written_title
FROM heads
