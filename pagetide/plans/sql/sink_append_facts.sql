SELECT * EXCLUDE (measure) FROM $stored_facts
