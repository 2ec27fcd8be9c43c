SELECT page_url, metadata FROM $page_schema_metadata
