WITH judged AS (
    SELECT event_date,
        CASE WHEN page_title IN (SELECT page_title FROM $page_catalog) THEN 'reported'
             WHEN coalesce(full_page_url, '') NOT LIKE '%example_org%' THEN 'other_site'
             WHEN full_page_url LIKE '%example_org/people%' THEN 'people'
             WHEN coalesce(page_title, '') IN ('', '(not set)', 'Page not found - Example') THEN 'no_title'
             WHEN count(*) OVER (PARTITION BY page_title, full_page_url) < 100 THEN 'few_views'
             WHEN 'http://' || full_page_url NOT IN (SELECT page_url FROM page_snapshots WHERE html IS NOT NULL)
                 THEN 'fetch_failed'
             ELSE 'title_differs' END AS outcome
    FROM $dated_hits
    WHERE is_view
)
SELECT event_date, outcome, count(*) AS page_views,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS view_share
FROM judged
GROUP BY event_date, outcome
