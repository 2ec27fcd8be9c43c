WITH visits AS (SELECT DISTINCT country, event_date, user_id FROM $dated_hits WHERE user_id IS NOT NULL)
SELECT d.country, d.event_date, count(DISTINCT user_id) FILTER (v.event_date = d.event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (v.event_date > d.event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
    users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT country, event_date FROM visits) AS d
JOIN visits AS v ON d.country IS NOT DISTINCT FROM v.country AND v.event_date BETWEEN d.event_date - 27 AND d.event_date
GROUP BY d.country, d.event_date
