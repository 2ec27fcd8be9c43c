SELECT page AS page_title, event_date, if(bool_and(late), 'insert', 'update') AS action,
    count(*) FILTER (late) AS late_hits,
    if(bool_and(late), NULL, count(*) FILTER (is_view AND NOT late)) AS old_views,
    if(bool_and(late), NULL, count(DISTINCT user_id) FILTER (NOT late)) AS old_users,
    count(*) FILTER (is_view) AS page_views, count(DISTINCT user_id) AS total_users
FROM (SELECT *, received_ts::DATE > event_date AS late FROM $dated_hits WHERE page IS NOT NULL)
GROUP BY page, event_date
HAVING bool_or(late)
