WITH shared AS (
    SELECT page_id, min(page_id) OVER (PARTITION BY page_title) AS kept_id
    FROM dim_pages
    QUALIFY count(page_title) OVER (PARTITION BY page_title) > 1
), numbered AS (
    SELECT facts.* REPLACE (kept_id AS page_id), row_number() OVER (PARTITION BY facts) AS occurrence
    FROM $stored_facts AS facts JOIN shared USING (page_id)
), facts AS (
    SELECT * FROM $stored_facts ANTI JOIN shared USING (page_id)
    UNION ALL
    SELECT * EXCLUDE (occurrence) FROM (SELECT DISTINCT * FROM numbered)
)
SELECT fact AS table_name, date_added, count(*) AS row_count, count(DISTINCT page_id) AS pages, sum(measure) AS total
FROM facts
GROUP BY ALL
UNION ALL
SELECT 'dim_pages', NULL, count(*), count(DISTINCT page_id), NULL
FROM dim_pages LEFT JOIN shared USING (page_id)
WHERE page_id = coalesce(kept_id, page_id)
