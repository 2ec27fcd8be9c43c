WITH arrivals AS (
    SELECT page, event_date, session_source, session_id, min(received_ts) AS arrival
    FROM $dated_hits
    WHERE session_medium = 'referral' AND page IS NOT NULL AND session_id IS NOT NULL
    GROUP BY ALL
)
SELECT page AS page_title, event_date, session_source AS source, media, arrival AS alert_ts
FROM arrivals JOIN (SELECT session_source, min(media) AS media FROM referral_sites GROUP BY 1) USING (session_source)
QUALIFY row_number() OVER (PARTITION BY page, event_date, session_source ORDER BY arrival) = 3
