SELECT page_title, event_date, engagement_duration, avg_engagement_duration FROM $engagement_by_raw_title
