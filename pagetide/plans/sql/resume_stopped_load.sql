WITH hits AS $scan_date_range,
facts AS (
    SELECT fact, date_added, page_id, measure FROM $stored_facts
    WHERE event_date NOT BETWEEN (SELECT max(date_added) FROM traffic_all) AND DATE '2024-03-09'
    UNION ALL
    SELECT fact, DATE '2024-03-10', page_id, measure FROM $loaded_facts
)
SELECT fact AS table_name, date_added, count(*) AS row_count, count(DISTINCT page_id) AS pages, sum(measure) AS total
FROM facts
GROUP BY ALL
UNION ALL
SELECT 'dim_pages', NULL, count(*), count(DISTINCT page_id), NULL FROM $append_new_pages
