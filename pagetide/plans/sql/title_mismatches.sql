WITH views AS (
    SELECT page_url, title AS html_title, page_title, page_title IS DISTINCT FROM title AS differs, count(*) AS views
    FROM $unique_hits JOIN $html_titles ON page_url = 'http://' || full_page_url
    WHERE is_view AND fetched AND page_title IS NOT NULL
    GROUP BY ALL
)
SELECT page_url, html_title, sum(views)::BIGINT AS page_views,
    (sum(views) FILTER (differs))::BIGINT AS mismatched_views,
    first(page_title ORDER BY views DESC, page_title) FILTER (differs) AS top_other_title
FROM views
GROUP BY ALL
HAVING bool_or(differs)
