WITH loaded AS (SELECT DISTINCT fact, event_date FROM $stored_facts),
gaps AS (
    SELECT fact, event_date + 1 AS first_date,
        lead(event_date) OVER (PARTITION BY fact ORDER BY event_date) - 1 AS last_date
    FROM loaded
)
SELECT *, (last_date - first_date + 1)::INT AS days,
    NOT EXISTS (SELECT 1 FROM loaded WHERE event_date BETWEEN first_date AND last_date) AS missing_everywhere
FROM gaps
WHERE first_date <= last_date
