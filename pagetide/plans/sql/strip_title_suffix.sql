SELECT DISTINCT page_title AS raw_title, page AS page_title FROM $unique_hits
