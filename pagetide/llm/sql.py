"""Independent DuckDB SQL implementations of `queries` over a `documents` view, used as references in the tests."""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    keep_id = doc_id AS kept,
    sha256(content) AS text_sha256
FROM texts
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[start:start + 4] FOR start IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached AS (
    FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, min(partner) AS class_id, any_value(n_links) AS n_links, doc_id = min(partner) AS representative
FROM reached JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id
"""

FINGERPRINT_NEAR_DUPLICATES = (
    f"SELECT doc_id, class_id, n_links FROM ({SIMILAR_DOCUMENTS})"
)

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[start:start + 3] FOR start IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM words
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner, one.size
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    FROM links
    UNION
    SELECT reached.doc_id, links.partner, reached.size FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, coalesce(min(partner), doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN reached USING (doc_id)
GROUP BY doc_id
"""
