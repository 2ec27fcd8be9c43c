-- One load on the `run_date` of the enclosing statement's one-row table `run`, starting from its `mark`.
WITH hits AS (
    SELECT * FROM hits
    WHERE received_ts < (SELECT run_date FROM run)
        AND event_date BETWEEN (SELECT mark FROM run) AND (SELECT run_date - 1 FROM run)
)
SELECT fact, (SELECT run_date FROM run) AS date_added, event_date,
    count(*) AS row_count, count(DISTINCT page_id) AS pages, sum(measure) AS total
FROM $loaded_facts
GROUP BY fact, event_date
