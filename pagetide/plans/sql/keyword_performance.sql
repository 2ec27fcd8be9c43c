WITH tags AS (
    SELECT DISTINCT page_url, lower(trim(unnest(regexp_extract_all(metadata, '"([^"]*)"', 1)), ' ')) AS keyword
    FROM $page_schema_metadata JOIN $html_schema_block USING (page_url)
    WHERE contains(block, 'keywords":[')
)
SELECT keyword, count(DISTINCT page_url) AS pages, count(*) FILTER (is_view) AS page_views,
    count(DISTINCT user_id) AS total_users, count(*) FILTER (is_goal) AS conversions
FROM tags LEFT JOIN $unique_hits ON page_url = 'http://' || full_page_url
WHERE keyword <> ''
GROUP BY keyword
