WITH acquired AS $acquisition
SELECT * FROM $long_measures
