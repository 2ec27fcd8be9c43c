WITH facts AS (
    SELECT *, row_number() OVER (
        PARTITION BY fact, page_id, event_date, channel, measure_type, measure, total_users, engagement_duration,
            page_views, source, region, country, media, media_type, media_subtype
        ORDER BY date_added DESC) AS version
    FROM $stored_facts
), ambiguous AS (
    SELECT a.page_id FROM dim_pages AS a JOIN dim_pages AS b ON a.page_title = b.page_title AND a.page_id <> b.page_id
)
SELECT fact, date_added, count(*) AS row_count,
    count(*) FILTER (page_id NOT IN (SELECT page_id FROM dim_pages)) AS orphan_rows,
    count(*) FILTER (page_id IN (SELECT page_id FROM ambiguous)) AS ambiguous_rows,
    count(*) FILTER (version > 1) AS repeated_rows,
    coalesce(date_added > (SELECT max(date_added) FROM traffic_all), true) AS unfinished
FROM facts
GROUP BY fact, date_added
