WITH views AS (
    SELECT event_date, medium,
        regexp_replace(lower(regexp_extract(page_referrer, '://([^/?#:]*)', 1)), '^www\.', '') AS host
    FROM $hits_by_session_origin
    WHERE is_view AND event_date IS NOT NULL
), listed AS (
    SELECT lower(trim(session_source, ' ')) AS listed_host, min(nullif(media_type, '')) AS listed_type
    FROM referral_sites GROUP BY 1
), sorted AS (
    SELECT event_date, listed_type,
        CASE WHEN coalesce(host, '') = '' THEN 'none' WHEN host = 'example.org' THEN 'own'
             WHEN medium IN ('social', 'email') THEN medium WHEN listed_host IS NOT NULL THEN 'media'
             WHEN medium = 'organic' THEN 'search' ELSE 'other' END AS category
    FROM views LEFT JOIN listed ON host = listed_host
)
SELECT event_date, category, if(category = 'media', listed_type, NULL) AS media_type, count(*) AS page_views
FROM sorted
GROUP BY ALL
