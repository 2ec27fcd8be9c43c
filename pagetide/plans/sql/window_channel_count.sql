SELECT * EXCLUDE (allocated_views) FROM $window_allocate_views
