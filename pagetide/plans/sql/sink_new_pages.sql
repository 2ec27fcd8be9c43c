SELECT * EXCLUDE (is_new) FROM $append_new_pages WHERE is_new
