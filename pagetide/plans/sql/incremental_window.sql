SELECT start_date + unnest(range(days))::INT AS event_date FROM $load_window
