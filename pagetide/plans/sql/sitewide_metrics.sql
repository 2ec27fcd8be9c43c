WITH by_period AS (
    SELECT *, unnest(['day', 'week', 'month']) AS period
    FROM (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS first_day FROM $dated_hits)
)
SELECT period, date_trunc(period, event_date)::DATE AS period_start,
    count(*) FILTER (is_view) AS page_views, count(*) FILTER (is_view AND seconds >= 10) AS engaged_views,
    count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS total_users,
    count(DISTINCT user_id) FILTER (date_trunc(period, first_day) = date_trunc(period, event_date)) AS new_users,
    total_users - new_users AS returning_users, sum(seconds) / nullif(total_users, 0) AS engagement_duration,
    count(*) FILTER (is_goal) AS conversions
FROM by_period
GROUP BY 1, 2
