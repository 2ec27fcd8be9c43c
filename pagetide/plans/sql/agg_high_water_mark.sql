SELECT max(date_added) AS mark FROM traffic_all
