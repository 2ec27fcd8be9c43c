SELECT strftime(event_date, '%Y%m') AS year_month, count(*) FILTER (is_view) AS page_views FROM $dated_hits GROUP BY ALL
