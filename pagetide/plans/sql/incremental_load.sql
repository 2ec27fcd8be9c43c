WITH hits AS $scan_date_range
SELECT * EXCLUDE (measure), DATE '2024-03-10' AS date_added FROM $loaded_facts
