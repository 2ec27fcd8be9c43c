SELECT date_trunc('hour', event_ts) AS hour_start, channel, count(*) AS hit_count,
    count(*) FILTER (is_view) AS page_views,
    count(*) FILTER (is_goal) AS conversions
FROM $timely_hits
GROUP BY ALL
