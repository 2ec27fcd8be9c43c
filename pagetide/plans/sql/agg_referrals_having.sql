SELECT page_title, event_date, r.session_source AS source, media, media_type, media_subtype,
    sum(sessions)::BIGINT AS sessions
FROM $filter_self_referrals AS r
JOIN referral_sites AS s ON r.session_source IS NOT DISTINCT FROM s.session_source
GROUP BY ALL
HAVING sum(sessions) >= 3
