WITH views AS (SELECT *, strftime(event_date, '%Y%m') AS year_month FROM $dated_hits WHERE is_view)
SELECT year_month, 'region' AS geo_level, country, region, count(*) AS page_views,
    count(DISTINCT user_id) AS total_users,
    count(*) / sum(count(*)) OVER (PARTITION BY year_month, country) AS view_share
FROM views GROUP BY year_month, country, region
UNION ALL
SELECT year_month, 'country', country, NULL, count(*), count(DISTINCT user_id),
    count(*) / sum(count(*)) OVER (PARTITION BY year_month)
FROM views GROUP BY year_month, country
UNION ALL
SELECT year_month, 'world', NULL, NULL, count(*), count(DISTINCT user_id), 1 FROM views GROUP BY year_month
