SELECT * EXCLUDE (page) FROM $regions_by_raw_title
