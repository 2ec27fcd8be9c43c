SELECT page_url, written_title, title FROM $written_titles JOIN $html_titles USING (page_url, fetched) WHERE fetched
