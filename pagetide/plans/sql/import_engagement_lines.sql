WITH lines AS (
    SELECT line_id, raw_line = '' OR raw_line LIKE '#%' OR raw_line LIKE 'pageTitle,date,%' AS skipped,
        regexp_extract(raw_line, '\A(?:"((?:[^"]|"")*)"|([^",]*)),(\d{8}),(\d{1,18}),(\d{1,18}),(\d{1,18})\z',
                       ['quoted', 'plain', 'day', 'views', 'users', 'seconds']) AS cell
    FROM engagement_lines
), valid AS (
    SELECT line_id, concat(replace(cell.quoted, '""', '"'), cell.plain) AS page_title,
        try_strptime(cell.day, '%Y%m%d')::DATE AS event_date, try_cast(cell.views AS BIGINT) AS page_views,
        try_cast(cell.users AS BIGINT) AS total_users, try_cast(cell.seconds AS BIGINT) AS engagement_seconds
    FROM lines
    WHERE NOT skipped AND event_date >= DATE '1900-01-01'
)
SELECT line_id,
    CASE WHEN skipped THEN 'skipped' WHEN event_date IS NULL THEN 'rejected'
         WHEN line_id = max(line_id) OVER (PARTITION BY page_title, event_date) THEN 'accepted'
             ELSE 'replaced' END AS status,
    page_title, event_date, page_views, total_users, engagement_seconds
FROM lines LEFT JOIN valid USING (line_id)
