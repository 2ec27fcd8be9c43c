SELECT * FROM $unique_hits WHERE event_date IS NOT NULL
