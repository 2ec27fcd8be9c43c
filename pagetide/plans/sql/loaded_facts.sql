-- The fact rows that one load makes of all of `hits`. Enclosing statements narrow `hits` to the load's window.
WITH reports AS (
    SELECT 'traffic_all' AS fact, * FROM $all_traffic
    UNION ALL BY NAME SELECT 'traffic_social' AS fact, * FROM $social_traffic
    UNION ALL BY NAME SELECT 'traffic_geography' AS fact, * FROM $geography_traffic
    UNION ALL BY NAME SELECT 'referrals_media' AS fact, * FROM $media_referrals
)
SELECT fact, page_id, page_title, event_date, channel, measure_type, measure_count, total_users, engagement_duration,
    page_views, source, sessions, region, country, region_page_views, media, media_type, media_subtype,
    coalesce(measure_count, region_page_views, sessions) AS measure
FROM reports JOIN $append_new_pages USING (page_title)
