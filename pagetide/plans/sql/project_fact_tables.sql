SELECT * EXCLUDE (page_title, measure), DATE '2024-03-10' AS date_added
FROM $loaded_facts SEMI JOIN dim_pages USING (page_id)
