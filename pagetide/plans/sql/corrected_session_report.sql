WITH uncorrected AS (
    SELECT *, session_source AS source, session_medium AS medium, session_channel AS channel FROM $session_source_report
)
SELECT *, replace(page_title, ' - Example', '') AS page FROM $corrected
