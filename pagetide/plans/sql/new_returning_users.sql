SELECT page AS page_title, event_date, count(DISTINCT user_id) FILTER (event_date = first_day) AS new_users,
    count(DISTINCT user_id) FILTER (event_date > first_day) AS returning_users, count(DISTINCT user_id) AS total_users
FROM (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS first_day FROM $dated_hits WHERE user_id IS NOT NULL)
GROUP BY page, event_date
