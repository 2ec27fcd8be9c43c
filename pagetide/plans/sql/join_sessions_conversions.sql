WITH visits AS (
    SELECT page, event_date, channel, sum(sessions)::BIGINT AS sessions FROM $corrected_session_report GROUP BY ALL
), goals AS (
    SELECT page, event_date, channel, count(*) FILTER (event_name = 'downloadThankYou') AS downloads,
        count(*) FILTER (event_name = 'emailFormSubmit') AS form_submissions
    FROM $hits_by_conversion_origin
    GROUP BY ALL
)
SELECT v.page AS page_title, v.event_date, v.channel, sessions, downloads, form_submissions, 'example.org' AS site
FROM visits AS v
LEFT JOIN goals AS g
    ON v.page IS NOT DISTINCT FROM g.page AND v.event_date = g.event_date AND v.channel IS NOT DISTINCT FROM g.channel
