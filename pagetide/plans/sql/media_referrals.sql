SELECT replace(page_title, ' - Example', '') AS page_title, event_date, source, media, media_type, media_subtype,
    sessions, site
FROM $agg_referrals_having JOIN $page_catalog USING (page_title)
