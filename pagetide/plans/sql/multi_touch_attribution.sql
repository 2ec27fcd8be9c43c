WITH touches AS (
    SELECT g.event_name AS goal, if(s.session_id IS NULL, '(none)', s.channel) AS channel,
        row_number() OVER (PARTITION BY event_id ORDER BY started_ts, s.session_id) AS place,
        count(*) OVER (PARTITION BY event_id) AS touch_count
    FROM (SELECT * FROM $unique_hits WHERE is_goal) AS g
    LEFT JOIN $session_summary AS s ON g.user_id = s.user_id
        AND started_ts BETWEEN event_ts - INTERVAL 30 DAY AND event_ts
)
SELECT goal, channel, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = touch_count) AS last_touch,
    sum(1 / touch_count) AS linear_credit
FROM touches
GROUP BY ALL
