WITH uncorrected AS (
    SELECT *, conv_source AS source, conv_medium AS medium, conv_channel AS channel FROM $unique_hits
)
SELECT * FROM $corrected
