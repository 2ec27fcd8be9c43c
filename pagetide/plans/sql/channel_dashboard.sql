WITH totals AS (
    SELECT strftime(event_date, '%Y%m') AS year_month,
        if(d.page_id IS NULL, 'Unknown', coalesce(nullif(d.page_type, ''), 'Other')) AS page_type, channel,
        coalesce(sum(measure_count) FILTER (measure_type = 'Sessions'), 0) AS sessions,
        coalesce(sum(measure_count) FILTER (measure_type = 'Downloads'), 0) AS downloads,
        coalesce(sum(measure_count) FILTER (measure_type = 'Form Submissions'), 0) AS form_submissions,
        coalesce(sum(page_views) FILTER (measure_type = 'Sessions'), 0) AS page_views
    FROM traffic_all AS t LEFT JOIN dim_pages AS d ON t.page_id = d.page_id
    GROUP BY 1, 2, 3
)
SELECT *, (downloads + form_submissions) / nullif(sessions, 0) AS conversion_rate FROM totals
