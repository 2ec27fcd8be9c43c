SELECT DISTINCT metadata, page_type, icon FROM $page_schema_metadata
