SELECT * EXCLUDE (date_added), date_added, coalesce(measure_count, region_page_views, sessions) AS measure
FROM (
    SELECT 'traffic_all' AS fact, * FROM traffic_all
    UNION ALL BY NAME SELECT 'traffic_social' AS fact, * FROM traffic_social
    UNION ALL BY NAME SELECT 'traffic_geography' AS fact, * FROM traffic_geography
    UNION ALL BY NAME SELECT 'referrals_media' AS fact, * FROM referrals_media
)
