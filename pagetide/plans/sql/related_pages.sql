WITH reads AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS audience
    FROM (SELECT DISTINCT session_id, page FROM $content_views WHERE session_id IS NOT NULL)
), pairs AS (
    SELECT a.page AS page_title, b.page AS related_title, count(*) AS shared_sessions,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM reads AS a JOIN reads AS b ON a.session_id = b.session_id AND a.page <> b.page
    GROUP BY a.page, a.audience, b.page, b.audience
    HAVING count(*) >= 3
)
SELECT page_title,
    (row_number() OVER (PARTITION BY page_title ORDER BY similarity DESC, shared_sessions DESC, related_title))::INT
        AS position,
    related_title, shared_sessions, similarity
FROM pairs
QUALIFY position <= 5
