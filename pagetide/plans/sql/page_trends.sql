WITH daily AS $daily_page_views
SELECT a.*, coalesce(sum(b.page_views), 0) / 7 AS prior_mean,
    a.page_views >= 10 AND 7 * a.page_views >= 3 * coalesce(sum(b.page_views), 0) AS is_spike
FROM daily AS a
LEFT JOIN daily AS b ON a.page_title = b.page_title AND b.event_date BETWEEN a.event_date - 7 AND a.event_date - 1
GROUP BY a.page_title, a.event_date, a.page_views, a.running_views
