SELECT acquired.*, page_id FROM $acquisition AS acquired JOIN dim_pages USING (page_title)
