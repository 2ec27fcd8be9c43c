WITH moves AS (
    SELECT page AS from_page, lead(page) OVER visit AS to_page,
        (epoch_us(lead(event_ts) OVER visit) - epoch_us(event_ts)) / 1e6 AS gap
    FROM $unique_hits
    WHERE is_view AND session_id IS NOT NULL AND page IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id ORDER BY event_ts, event_id)
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share,
    avg(gap) AS mean_seconds
FROM moves
GROUP BY from_page, to_page
