SELECT page AS page_title, event_date, channel, event_name AS goal, count(*) AS conversions,
    count(DISTINCT user_id) AS converting_users
FROM $hits_by_conversion_origin
WHERE is_goal AND event_date IS NOT NULL
GROUP BY page, event_date, channel, event_name
