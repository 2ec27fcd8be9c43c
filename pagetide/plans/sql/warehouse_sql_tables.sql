SELECT fact, page_id, strftime(event_date, '%Y%m') AS year_month, dim_pages.page_id IS NOT NULL AS known_page,
    page_title, page_type, count(*) AS row_count, sum(measure) AS total
FROM $stored_facts LEFT JOIN dim_pages USING (page_id)
GROUP BY ALL
