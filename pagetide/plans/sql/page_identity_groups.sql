WITH RECURSIVE links AS (
    SELECT page, regexp_extract(full_page_url, '^[^?#]*') AS url, count(*) AS views
    FROM $content_views
    WHERE url NOT IN ('', '(not set)')
    GROUP BY ALL
), reachable(origin, page) AS (
    SELECT page, page FROM links
    UNION
    SELECT origin, b.page FROM reachable JOIN links AS a USING (page) JOIN links AS b USING (url)
)
SELECT origin AS page_title, min(page) AS group_title, count(DISTINCT page) AS group_titles,
    count(DISTINCT url) AS group_urls, sum(views)::BIGINT AS group_views
FROM reachable JOIN links USING (page)
GROUP BY origin
