WITH uncorrected AS (
    SELECT * REPLACE (replace(page_title, ' - Example', '') AS page_title)
    FROM $merge_report_pulls
    WHERE page_title IS NOT NULL AND event_date IS NOT NULL
), visits AS (
    SELECT page_title, event_date, channel, 'example.org' AS site, sum(sessions) AS sessions
    FROM $corrected WHERE scope = 'session' GROUP BY ALL
), goals AS (
    SELECT page_title, event_date, channel, sum(downloads) AS downloads, sum(form_submissions) AS form_submissions
    FROM $corrected WHERE scope = 'conversion' GROUP BY ALL
)
SELECT * FROM visits LEFT JOIN goals USING (page_title, event_date, channel)
