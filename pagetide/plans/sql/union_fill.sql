SELECT * FROM $agg_distinct_pages UNION ALL BY NAME SELECT * FROM $acquisition
