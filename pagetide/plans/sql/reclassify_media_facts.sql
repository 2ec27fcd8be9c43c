WITH entries AS (
    SELECT session_source AS source, media, media_type, media_subtype
    FROM referral_sites
    QUALIFY row_number() OVER (
        PARTITION BY session_source ORDER BY media NULLS LAST, media_type NULLS LAST, media_subtype NULLS LAST) = 1
)
SELECT page_id, event_date, source, e.media, e.media_type, e.media_subtype, sessions, date_added,
    if([e.media, e.media_type, e.media_subtype] IS DISTINCT FROM [f.media, f.media_type, f.media_subtype],
       'updated', 'unchanged') AS action
FROM referrals_media AS f JOIN entries AS e USING (source)
UNION ALL
SELECT *, 'unlisted' FROM referrals_media ANTI JOIN entries USING (source)
