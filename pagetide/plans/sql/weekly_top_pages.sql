WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start, channel ORDER BY page_views DESC, page))::INT AS position
    FROM (
        SELECT date_trunc('week', event_date)::DATE AS week_start, channel, page, count(*) AS page_views
        FROM $content_views WHERE event_date IS NOT NULL GROUP BY ALL
    )
)
SELECT a.week_start, a.channel, a.position, a.page AS page_title, a.page_views, b.position AS previous_position
FROM ranked AS a
LEFT JOIN ranked AS b
    ON a.week_start = b.week_start + 7 AND a.channel IS NOT DISTINCT FROM b.channel AND a.page = b.page
WHERE a.position <= 10
