WITH acquired AS $exported_acquisition
SELECT * REPLACE (round_even(measure_count, 1) AS measure_count)
FROM $long_measures
WHERE channel <> 'Unassigned' AND measure_count > 0
