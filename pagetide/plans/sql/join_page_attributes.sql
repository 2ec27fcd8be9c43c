SELECT daily.* EXCLUDE (engagement_duration), page_type, icon
FROM $engagement_per_user AS daily LEFT JOIN $page_catalog USING (page_title)
