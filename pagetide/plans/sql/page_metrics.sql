SELECT page AS page_title, event_date, daily.page_views, total_users, engagement_duration, avg_engagement_duration,
    page_type, icon
FROM $engagement_by_raw_title AS daily JOIN $page_catalog USING (page_title)
