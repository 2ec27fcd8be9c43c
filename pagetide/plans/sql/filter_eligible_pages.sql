SELECT page_title, full_page_url, count(*) AS page_views FROM $site_page_views GROUP BY ALL HAVING count(*) >= 100
