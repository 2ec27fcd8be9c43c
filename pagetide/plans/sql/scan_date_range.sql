SELECT * FROM hits WHERE event_date BETWEEN (SELECT max(date_added) FROM traffic_all) AND DATE '2024-03-09'
