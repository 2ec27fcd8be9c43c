SELECT * FROM $filter_active_channels LEFT JOIN $page_metrics USING (page_title, event_date)
