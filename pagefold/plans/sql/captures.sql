SELECT record_id, content, url, site, crawl_session, crawled_at, captured_at, captured_at::DATE AS capture_day,
    coalesce(active = '1', false) AS active, corpus, type AS mime_type, client_country, client_lang, level
FROM checked_records
WHERE line_id IS NULL AND reason IS NULL
