SELECT * FROM $session_source_report SEMI JOIN $page_catalog USING (page_title)
