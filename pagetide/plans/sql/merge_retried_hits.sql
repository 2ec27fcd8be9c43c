WITH deliveries AS (
    SELECT * EXCLUDE (delivery_id),
        row_number() OVER (PARTITION BY event_id ORDER BY received_ts, delivery_id NULLS FIRST) AS turn
    FROM (FROM hits UNION ALL BY NAME FROM hit_retries)
), merged AS (
    SELECT event_id, any_value(COLUMNS(* EXCLUDE (event_id, turn)) ORDER BY turn) FROM deliveries GROUP BY event_id
), arrivals AS (
    SELECT event_id, max(received_ts) AS last_received_ts FROM deliveries GROUP BY event_id
), unlike_first AS (
    FROM merged EXCEPT SELECT * EXCLUDE (turn) FROM deliveries WHERE turn = 1
)
SELECT *, event_id IN (SELECT event_id FROM unlike_first) AS restored FROM merged JOIN arrivals USING (event_id)
