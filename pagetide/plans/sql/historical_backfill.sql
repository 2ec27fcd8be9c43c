WITH hits AS (SELECT * FROM hits WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'),
dim_pages AS (SELECT * FROM dim_pages WHERE false)
SELECT fact, event_date, count(*) AS row_count, count(DISTINCT page_id) AS pages, sum(measure) AS total
FROM $loaded_facts
GROUP BY ALL
