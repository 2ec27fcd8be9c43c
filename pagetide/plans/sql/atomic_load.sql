WITH hits AS $scan_date_range,
old AS (
    SELECT fact, event_date, measure, date_added, (SELECT max(date_added) FROM traffic_all) AS mark FROM $stored_facts
), new AS MATERIALIZED (
    SELECT fact, event_date, measure FROM $loaded_facts
), readings AS (
    SELECT attempt::INT AS attempt, place, attempt = 3 AND days > 0 AS loaded
    FROM range(1, 4) AS attempts(attempt), unnest(['warehouse', 'export']) AS places(place), $load_window
), found AS (
    SELECT attempt, place, fact, event_date, measure FROM readings, old
    WHERE if(place = 'export', NOT loaded AND date_added = mark,
             NOT (loaded AND event_date BETWEEN mark AND DATE '2024-03-09'))
    UNION ALL
    SELECT attempt, place, fact, event_date, measure FROM readings, new WHERE loaded
    UNION ALL
    SELECT attempt, place, unnest(['traffic_all', 'traffic_social', 'traffic_geography', 'referrals_media']), NULL, 0
    FROM readings
)
SELECT attempt, place, fact, count(event_date) AS row_count, max(event_date) AS last_date, sum(measure) AS total
FROM found
GROUP BY ALL
