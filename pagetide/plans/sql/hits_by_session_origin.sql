WITH uncorrected AS (
    SELECT *, session_source AS source, session_medium AS medium, session_channel AS channel FROM $unique_hits
)
SELECT * FROM $corrected
