SELECT page_id, page_title,
    (SELECT coalesce(sum(measure_count), 0) FROM traffic_all WHERE page_id = d.page_id AND measure_type = 'Sessions')
        AS sessions,
    (SELECT coalesce(sum(measure_count), 0) FROM traffic_all WHERE page_id = d.page_id AND measure_type = 'Downloads')
        AS downloads,
    (SELECT coalesce(sum(sessions), 0)::BIGINT FROM traffic_social WHERE page_id = d.page_id) AS social_sessions,
    (SELECT coalesce(sum(region_page_views), 0)::BIGINT FROM traffic_geography WHERE page_id = d.page_id)
        AS region_page_views,
    (SELECT coalesce(sum(sessions), 0)::BIGINT FROM referrals_media WHERE page_id = d.page_id) AS media_sessions,
    (SELECT source FROM traffic_social WHERE page_id = d.page_id AND source IS NOT NULL
     GROUP BY source ORDER BY sum(sessions) DESC, source LIMIT 1) AS top_social_source,
    (SELECT country FROM traffic_geography WHERE page_id = d.page_id AND country IS NOT NULL
     GROUP BY country ORDER BY sum(region_page_views) DESC, country LIMIT 1) AS top_country,
    (SELECT media FROM referrals_media WHERE page_id = d.page_id AND media IS NOT NULL
     GROUP BY media ORDER BY sum(sessions) DESC, media LIMIT 1) AS top_media
FROM dim_pages AS d
