-- The repeated run on 2024-02-26 either has an empty window or repeats the one before, so it is left out.
WITH run_1 AS (SELECT DATE '2024-02-12' AS run_date, max(date_added) AS mark FROM traffic_all),
load_1 AS (WITH run AS (FROM run_1) FROM $scheduled_load),
run_2 AS (
    SELECT DATE '2024-02-26' AS run_date, coalesce(max(date_added), (SELECT mark FROM run_1)) AS mark
    FROM load_1 WHERE fact = 'traffic_all'
),
load_2 AS (WITH run AS (FROM run_2) FROM $scheduled_load),
run_3 AS (
    SELECT DATE '2024-03-11' AS run_date, coalesce(max(date_added), (SELECT mark FROM run_2)) AS mark
    FROM load_2 WHERE fact = 'traffic_all'
),
load_3 AS (WITH run AS (FROM run_3) FROM $scheduled_load)
SELECT * FROM load_1 WHERE event_date < (SELECT mark FROM run_2)
UNION ALL SELECT * FROM load_2 WHERE event_date < (SELECT mark FROM run_3)
UNION ALL SELECT * FROM load_3
