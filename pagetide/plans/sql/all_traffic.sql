WITH acquired AS $acquisition, daily AS $page_metrics
SELECT site, page_title, event_date, channel, measure_type, measure_count, page_title || '_' || event_date AS uid,
    total_users, engagement_duration, avg_engagement_duration, page_type, icon, page_views
FROM $allocated_views
