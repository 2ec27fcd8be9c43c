WITH acquired AS $acquisition, daily AS (SELECT *, page_views AS undivided_views FROM $page_metrics)
SELECT page_title, event_date, channel, measure_type, undivided_views AS page_views, shares AS channel_count,
    page_views AS allocated_views
FROM $allocated_views
