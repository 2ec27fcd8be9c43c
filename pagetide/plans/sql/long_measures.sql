-- The enclosing statement's table `acquired`, with one row for each measure.
SELECT * EXCLUDE (sessions, downloads, form_submissions),
    unnest(['Sessions', 'Downloads', 'Form Submissions']) AS measure_type,
    unnest([sessions, downloads, form_submissions]::DOUBLE[]) AS measure_count
FROM acquired
