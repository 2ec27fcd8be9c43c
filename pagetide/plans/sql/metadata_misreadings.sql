-- DuckDB's parser lets trailing commas, NaN and infinities pass, so these are looked for outside the strings.
WITH objects AS (
    SELECT page_url, block,
        if(json_valid(block) AND regexp_matches(block, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(block, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'), block, NULL) AS object
    FROM $html_schema_block
), members AS (
    SELECT page_url, tree.* FROM objects, json_tree(object) AS tree
), repeating AS (
    SELECT DISTINCT page_url FROM members GROUP BY page_url, parent, key HAVING count(*) > 1
), texts AS (
    SELECT top.page_url, top.key, list(text.value ->> '$$' ORDER BY text.id) AS texts
    FROM members AS top JOIN members AS text
        ON top.page_url = text.page_url AND top.id = if(top.type = 'ARRAY', text.parent, text.id)
    WHERE top.path = '$$' AND text.type = 'VARCHAR' AND (text.value ->> '$$') <> ''
        AND top.page_url NOT IN (FROM repeating)
    GROUP BY ALL
), stated AS (
    SELECT page_url, any_value(texts[1]) FILTER (key = 'articleSection') AS program,
        any_value(array_to_string(texts, '|')) FILTER (key = 'keywords') AS keywords,
        coalesce(keywords, any_value(array_to_string(texts, '|')) FILTER (key = '@type')) AS words,
        CASE WHEN words ILIKE '%article%' THEN 'Article' WHEN words ILIKE '%report%' THEN 'Report' END AS named_type
    FROM texts
    GROUP BY page_url
)
SELECT page_url,
    CASE WHEN block IS NULL THEN 'none' WHEN object IS NULL OR repeating.page_url IS NOT NULL THEN 'broken'
         ELSE 'parsed' END AS status,
    stated.program, keywords, coalesce(named_type, '') AS page_type,
    by_text.program AS text_program, by_text.page_type AS text_type,
    status = 'parsed' AND (stated.program IS DISTINCT FROM text_program OR coalesce(named_type, '') <> text_type)
        AS differs
FROM objects JOIN $page_schema_metadata AS by_text USING (page_url)
LEFT JOIN stated USING (page_url) LEFT JOIN repeating USING (page_url)
