WITH visits AS (
    SELECT user_id, date_trunc('week', event_date)::DATE AS week,
        date_trunc('week', first_value(event_date) OVER history)::DATE AS cohort_week,
        first_value(channel) OVER history AS first_channel
    FROM $hits_by_session_origin
    WHERE event_date IS NOT NULL AND user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY event_date, event_ts, event_id)
)
SELECT cohort_week, first_channel, ((week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT user_id) AS active_users,
    cohort_users, active_users / cohort_users AS retention
FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_week, first_channel) AS cohort_users FROM visits)
GROUP BY 1, 2, 3, cohort_users
