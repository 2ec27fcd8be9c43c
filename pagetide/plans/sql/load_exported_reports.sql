WITH acquired AS $exported_acquisition,
daily AS (
    SELECT replace(page_title, ' - Example', '') AS page_title, event_date, page_views, total_users,
        engagement_seconds / nullif(total_users, 0) AS engagement_duration
    FROM $import_engagement_lines
    WHERE status = 'accepted'
)
SELECT page_id, event_date, channel, measure_type, measure_count, total_users, engagement_duration, page_views
FROM $allocated_views JOIN dim_pages USING (page_title)
