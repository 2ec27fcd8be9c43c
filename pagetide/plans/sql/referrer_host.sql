SELECT DISTINCT page_referrer, string_split(string_split(page_referrer, 'https://')[-1], '/')[1] AS host FROM hits
