WITH taken AS (SELECT * FROM $timely_hits WHERE user_id IS NOT NULL)
SELECT g.event_id AS goal_event_id, g.event_name AS goal, v.event_id AS view_event_id, v.page_title AS viewed_title,
    (epoch_us(g.event_ts) - epoch_us(v.event_ts)) / 1e6 AS seconds_before
FROM (SELECT * FROM taken WHERE is_goal) AS g
LEFT JOIN (SELECT * FROM taken WHERE is_view) AS v
    ON g.user_id = v.user_id AND v.event_ts BETWEEN g.event_ts - INTERVAL 30 MINUTE AND g.event_ts
