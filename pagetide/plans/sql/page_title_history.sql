WITH daily AS (
    SELECT 'http://' || full_page_url AS page_url, event_date, page AS page_title, count(*) AS views
    FROM $site_page_views
    GROUP BY ALL
), leading_titles AS (
    FROM daily QUALIFY row_number() OVER (PARTITION BY page_url, event_date ORDER BY views DESC, page_title) = 1
), renames AS (
    FROM leading_titles
    QUALIFY page_title IS DISTINCT FROM lag(page_title) OVER (PARTITION BY page_url ORDER BY event_date)
)
SELECT page_url, (row_number() OVER by_date)::INT AS version, page_title, event_date AS valid_from,
    lead(event_date) OVER by_date AS valid_to
FROM renames
WINDOW by_date AS (PARTITION BY page_url ORDER BY event_date)
