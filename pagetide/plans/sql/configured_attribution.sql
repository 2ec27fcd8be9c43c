WITH paid AS (
    SELECT * REPLACE (session_medium AS medium, session_channel AS channel,
            if(session_source LIKE '%facebook%' AND session_medium = 'cpc', 'paid-network', session_source) AS source),
        [source, medium, channel] AS by_default
    FROM $corrected_session_report
), mail AS (
    SELECT * REPLACE (
        if(source LIKE '%mail_google_com%' OR regexp_matches(medium, 'web-email|sfmail|outlook'), 'email', medium)
            AS medium,
        CASE WHEN source LIKE '%linkedin%' OR source LIKE '%lnkd_in%' THEN 'linkedin'
             WHEN source LIKE '%facebook%' THEN 'facebook'
             WHEN source LIKE '%dlvr_it%' OR source LIKE '%twitter%' OR source = 't.co' THEN 'twitter'
             ELSE source END AS source)
    FROM paid
), social AS (
    SELECT * REPLACE (
        CASE WHEN regexp_matches(source, 'linkedin|facebook|twitter|instagram')
                OR regexp_matches(medium, 'twitter|fbdvby') OR page_referrer LIKE '%/t_co/%' THEN 'social'
             WHEN medium = 'Email' THEN 'email'
             ELSE medium END AS medium,
        CASE WHEN page_referrer LIKE '%/t_co/%' THEN 'twitter'
             WHEN source LIKE '%instagram%' THEN 'instagram'
             ELSE source END AS source)
    FROM mail
), channels AS (
    SELECT * REPLACE (
        CASE WHEN source = 'linkedin' THEN 'Professional' WHEN medium = 'social' THEN 'Organic Social'
             WHEN medium = 'email' THEN 'Email' WHEN medium IS NOT NULL THEN channel END AS channel)
    FROM social
)
SELECT session_source, session_medium, session_channel, source, medium, channel,
    sum(sessions)::BIGINT AS sessions, sum(page_views)::BIGINT AS page_views,
    sum(if([source, medium, channel] IS DISTINCT FROM by_default, sessions, 0))::BIGINT AS changed_sessions
FROM channels
GROUP BY ALL
