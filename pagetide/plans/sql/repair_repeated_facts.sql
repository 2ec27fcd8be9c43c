WITH facts AS $stored_facts,
kept AS (
    SELECT * EXCLUDE (date_added), max(date_added) AS last_added
    FROM facts
    WHERE coalesce(date_added <= (SELECT max(date_added) FROM traffic_all), true)
    GROUP BY ALL
)
SELECT fact, event_date, rows_before, count(page_id) AS rows_after, max(last_added) AS last_added,
    coalesce(sum(measure), 0) AS total
FROM (SELECT fact, event_date, count(*) AS rows_before FROM facts GROUP BY ALL)
LEFT JOIN kept USING (fact, event_date)
GROUP BY ALL
