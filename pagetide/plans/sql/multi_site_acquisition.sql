SELECT site, page_title, event_date, channel, sessions, downloads, form_submissions FROM $acquisition
UNION ALL
SELECT site, page_title, event_date, channel, sessions, NULL, NULL FROM $second_site_acquisition
