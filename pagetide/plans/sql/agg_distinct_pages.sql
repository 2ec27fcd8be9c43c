SELECT DISTINCT site, page_title FROM $page_catalog
