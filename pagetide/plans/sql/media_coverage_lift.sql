WITH by_source AS (
    SELECT page, event_date, session_source, count(*) AS views
    FROM $dated_hits SEMI JOIN referral_sites USING (session_source)
    WHERE is_view AND session_medium = 'referral'
    GROUP BY ALL
), coverage AS (
    SELECT page AS page_title, event_date AS coverage_date, sum(views)::BIGINT AS media_views,
        first(session_source ORDER BY views DESC, session_source) AS top_source
    FROM by_source
    GROUP BY page, event_date
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY sum(views) DESC, event_date) = 1
)
SELECT page_title, coverage_date, media_views, top_source,
    coalesce(sum(page_views) FILTER (event_date - coverage_date BETWEEN -7 AND -1), 0)::BIGINT AS views_before,
    (sum(page_views) FILTER (event_date - coverage_date BETWEEN 0 AND 6))::BIGINT AS views_after,
    views_after / nullif(views_before, 0) AS lift
FROM coverage JOIN $daily_page_views USING (page_title)
WHERE media_views >= 3
GROUP BY 1, 2, 3, 4
