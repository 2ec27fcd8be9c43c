SELECT session_source, media, media_type, media_subtype, count(*) AS listings FROM referral_sites GROUP BY ALL
