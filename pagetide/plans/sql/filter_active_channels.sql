SELECT * FROM $unpivot_measures WHERE channel <> 'Unassigned' AND measure_count > 0
