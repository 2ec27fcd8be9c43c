SELECT * EXCLUDE (measure) FROM $stored_facts WHERE date_added = (SELECT max(date_added) FROM traffic_all)
