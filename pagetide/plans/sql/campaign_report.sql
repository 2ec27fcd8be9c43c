WITH titles AS (
    SELECT DISTINCT campaign, title AS page_title FROM campaign_pages JOIN $html_titles USING (page_url)
    WHERE campaign IS NOT NULL
), origins AS (
    SELECT * FROM $corrected_session_report JOIN titles USING (page_title)
), acquired AS (
    SELECT *
    FROM (SELECT campaign, page, event_date, channel, sum(sessions) AS sessions FROM origins GROUP BY ALL)
    LEFT JOIN (
        SELECT campaign, page, event_date, channel, count(*) FILTER (event_name = 'downloadThankYou') AS downloads,
            count(*) FILTER (event_name = 'emailFormSubmit') AS form_submissions
        FROM $hits_by_conversion_origin JOIN titles USING (page_title)
        GROUP BY ALL
    ) USING (campaign, page, event_date, channel)
), report_rows AS (
    SELECT campaign, 'all_traffic' AS report, page, event_date, measure_count AS measure
    FROM $long_measures
    JOIN (SELECT * FROM $engagement_by_raw_title JOIN titles USING (page_title)) USING (campaign, page, event_date)
    WHERE channel <> 'Unassigned' AND measure_count > 0
    UNION ALL
    SELECT campaign, 'social_traffic', page, event_date, sum(sessions)
    FROM origins WHERE medium = 'social' GROUP BY campaign, page, event_date, source
    UNION ALL
    SELECT campaign, 'geography_traffic', page, event_date, region_page_views
    FROM $regions_by_raw_title JOIN titles USING (page_title)
    UNION ALL
    SELECT campaign, 'media_referrals', replace(page_title, ' - Example', ''), event_date, sessions
    FROM $agg_referrals_having JOIN titles USING (page_title)
)
SELECT campaign, report, page AS page_title, count(*) AS row_count, count(DISTINCT event_date) AS days,
    sum(measure) AS total
FROM report_rows
GROUP BY ALL
