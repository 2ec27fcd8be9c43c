SELECT page_url, program FROM $page_schema_metadata
