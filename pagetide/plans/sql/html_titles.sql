WITH pieces AS (
    SELECT page_url, unnest(parts) AS piece, unnest(range(len(parts))) AS place
    FROM (SELECT page_url, regexp_extract_all(written_title, '&#?[A-Za-z0-9]+;|&|[^&]+') AS parts FROM $written_titles)
), coded AS (
    SELECT page_url, piece, place,
        coalesce(named.code, try_cast(regexp_extract(piece, '^&#([0-9]+);', 1) AS INT),
                 try_cast('0x' || regexp_extract(piece, '^&#[xX]([0-9a-fA-F]+);', 1) AS INT)) AS code
    FROM pieces LEFT JOIN $named_entities AS named ON piece = entity
), decoded AS (
    SELECT page_url, string_agg(
        if(code BETWEEN 1 AND 1114111 AND code NOT BETWEEN 55296 AND 57343, chr(code), piece), '' ORDER BY place
    ) AS title
    FROM coded
    GROUP BY page_url
)
SELECT page_url, fetched, coalesce(title, written_title) AS title
FROM $written_titles LEFT JOIN decoded USING (page_url)
