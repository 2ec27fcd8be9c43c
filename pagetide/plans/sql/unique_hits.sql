-- Every hit once, with the terms that most statements need.
SELECT DISTINCT
    *,
    replace(page_title, ' - Example', '') AS page,
    event_name = 'page_view' AS is_view,
    event_name IN ('emailFormSubmit', 'downloadThankYou', 'donationComplete', 'eventRegistration') AS is_goal,
    coalesce(engagement_seconds, 0) AS seconds
FROM hits
