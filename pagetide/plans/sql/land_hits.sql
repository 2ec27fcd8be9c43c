SELECT event_date, event_name, count(*) AS hit_count, count(DISTINCT user_id) AS users,
    sum(seconds)::BIGINT AS engagement_seconds,
    count(*) FILTER (received_ts::DATE > event_date) AS late_hits
FROM $dated_hits
WHERE event_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY ALL
