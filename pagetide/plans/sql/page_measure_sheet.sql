WITH acquired AS $union_fill
SELECT * FROM $long_measures
