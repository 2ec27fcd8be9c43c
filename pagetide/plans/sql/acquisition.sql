WITH hits AS (SELECT * FROM hits SEMI JOIN $page_catalog USING (page_title))
SELECT * FROM $join_sessions_conversions
