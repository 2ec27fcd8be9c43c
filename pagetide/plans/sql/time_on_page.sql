SELECT page AS page_title, count(*) AS timed_views, avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM $unique_hits
WHERE is_view AND engagement_seconds >= 0
GROUP BY page
