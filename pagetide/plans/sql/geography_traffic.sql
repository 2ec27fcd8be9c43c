SELECT page AS page_title, event_date, region, country, region_page_views, site
FROM $regions_by_raw_title JOIN $page_catalog USING (page_title)
