WITH titles AS (
    SELECT page_id, page_title AS title FROM dim_pages
    UNION
    SELECT NULL, page FROM $unique_hits AS h ANTI JOIN dim_pages AS d ON h.page = d.page_title
), words AS (
    SELECT *, count(*) OVER (PARTITION BY page_id, title) AS size
    FROM (SELECT DISTINCT *, unnest(string_split(replace(lower(title), ' - example', ''), ' ')) AS word FROM titles)
    WHERE word <> ''
)
SELECT u.title AS unknown_title, s.page_id, s.title AS stored_title,
    count(*) / (u.size + s.size - count(*)) AS similarity
FROM words AS u JOIN words AS s USING (word)
WHERE u.page_id IS NULL AND s.page_id IS NOT NULL
GROUP BY u.title, u.size, s.page_id, s.title, s.size
HAVING similarity >= 0.8
