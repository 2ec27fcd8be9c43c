WITH listed AS (
    SELECT lower(trim(session_source, ' ')) AS listed_domain, min(media) AS media
    FROM referral_sites
    WHERE listed_domain <> ''
    GROUP BY ALL
), referrals AS (
    SELECT *, lower(trim(session_source, ' ')) AS host,
        session_source IN (SELECT session_source FROM referral_sites) AS is_exact
    FROM $dated_hits
    WHERE session_medium = 'referral'
        AND string_split(string_split(page_referrer, 'https://')[-1], '/')[1] <> 'example.org'
), matched AS (
    FROM referrals JOIN listed ON host = listed_domain OR ends_with(host, '.' || listed_domain)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY length(listed_domain) DESC) = 1
)
SELECT listed_domain, event_date, media, count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (is_exact) AS exact_sessions, sessions - exact_sessions AS lost_sessions
FROM matched
GROUP BY listed_domain, event_date, media
