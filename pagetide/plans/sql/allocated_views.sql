-- The measures of `acquired` with their share of the views in `daily`, rounded half to even in whole numbers.
WITH paired AS (
    SELECT *, count(*) OVER (PARTITION BY page_title, event_date, measure_type) AS shares,
        page_views::HUGEINT * 100 AS hundredths
    FROM $long_measures LEFT JOIN daily USING (page_title, event_date)
    WHERE channel <> 'Unassigned' AND measure_count > 0
)
SELECT * EXCLUDE (hundredths) REPLACE (
    round_even(measure_count, 1) AS measure_count,
    (hundredths // shares + (2 * (hundredths % shares) + (hundredths // shares) % 2 > shares)::INT) / 100 AS page_views)
FROM paired
