WITH spellings AS (SELECT lower(trim(session_source, ' ')) FROM referral_sites)
SELECT session_source, count(DISTINCT session_id) AS sessions, count(*) FILTER (is_view) AS page_views,
    count(DISTINCT page) AS pages, min(event_date) AS first_date, max(event_date) AS last_date,
    coalesce(lower(trim(session_source, ' ')) IN (FROM spellings), false) AS nearly_listed
FROM $hits_by_session_origin ANTI JOIN referral_sites USING (session_source)
WHERE event_date IS NOT NULL AND session_medium = 'referral' AND medium = 'referral' AND session_source <> 'example.org'
GROUP BY session_source
