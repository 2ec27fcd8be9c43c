WITH RECURSIVE reachable(origin, url) AS (
    SELECT page_url, page_url FROM page_snapshots
    UNION
    SELECT origin, redirect_url FROM reachable JOIN page_snapshots ON url = page_url WHERE redirect_url IS NOT NULL
), ends AS (
    SELECT origin, url AS final_url, (count(*) OVER (PARTITION BY origin) - 1)::INT AS hops,
        CASE WHEN page_url IS NULL THEN 'missing' WHEN html IS NULL THEN 'failed' ELSE 'page' END AS outcome
    FROM reachable LEFT JOIN page_snapshots ON url = page_url
    QUALIFY redirect_url IS NULL
)
SELECT page_url, coalesce(outcome, 'loop') AS outcome, final_url, hops
FROM page_snapshots LEFT JOIN ends ON page_url = origin
