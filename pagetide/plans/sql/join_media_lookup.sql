SELECT page_title, event_date, r.session_source, page_referrer, sum(sessions)::BIGINT AS sessions,
    media, media_type, media_subtype
FROM $filter_self_referrals AS r
JOIN referral_sites AS s ON r.session_source IS NOT DISTINCT FROM s.session_source
GROUP BY ALL
