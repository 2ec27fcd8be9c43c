WITH seeds AS (
    SELECT * REPLACE (if(outcome = 'page', final_url, page_url) AS page_url)
    FROM $eligible_pages LEFT JOIN $resolve_redirects USING (page_url)
)
SELECT * EXCLUDE (raw_title, fetched)
FROM $described_seeds
QUALIFY row_number() OVER (PARTITION BY page_title ORDER BY page_views DESC, page_url) = 1
