SELECT * FROM $hits_by_session_origin WHERE received_ts <= event_ts + INTERVAL 24 HOUR
