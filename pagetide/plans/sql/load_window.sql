SELECT DATE '2024-03-10' AS run_date, max(date_added) AS start_date, DATE '2024-03-09' AS end_date,
    greatest(DATE '2024-03-10' - max(date_added), 0)::INT AS days
FROM traffic_all
