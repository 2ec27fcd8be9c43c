SELECT *, count(*) OVER (PARTITION BY session_source) AS source_rows
FROM (
    SELECT nullif(media, '') AS media, nullif(session_source, '') AS session_source,
        nullif(media_type, '') AS media_type, nullif(media_subtype, '') AS media_subtype
    FROM referral_sites
)
WHERE coalesce(media, session_source, media_type, media_subtype) IS NOT NULL
