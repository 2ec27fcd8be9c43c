WITH views AS (
    SELECT page, time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM $content_views
    WHERE received_ts <= event_ts + INTERVAL 24 HOUR
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, page))::INT AS position,
    page AS page_title, count(*) AS page_views
FROM views
GROUP BY window_start, page
QUALIFY position <= 5
