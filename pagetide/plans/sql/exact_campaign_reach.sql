WITH ranges(start_date, end_date) AS (
    VALUES (DATE '2024-01-01', DATE '2024-03-31'), (DATE '2024-02-07', DATE '2024-02-22'),
        (DATE '2024-02-15', DATE '2024-03-05'), (DATE '2024-02-29', DATE '2024-02-29')
), visits AS (
    SELECT DISTINCT 'http://' || full_page_url AS page_url, event_date, user_id FROM hits WHERE page_url IS NOT NULL
), lists AS (
    SELECT DISTINCT * FROM campaign_pages WHERE campaign IS NOT NULL
), labelled AS (
    SELECT campaign, event_date, user_id FROM lists LEFT JOIN visits USING (page_url)
    UNION ALL SELECT NULL, event_date, user_id FROM visits
    UNION ALL SELECT NULL, NULL, NULL
)
SELECT campaign, start_date, end_date,
    count(DISTINCT user_id) FILTER (event_date BETWEEN start_date AND end_date) AS total_users,
    count(user_id) FILTER (event_date BETWEEN start_date AND end_date) AS summed_users
FROM labelled, ranges
GROUP BY ALL
