WITH histories AS (
    SELECT window_from, content,
        list(crawl_session ORDER BY captured_at, crawl_session) AS crawl_id,
        list(strftime(crawled_at, '%Y-%m-%dT%H:%M:%SZ') ORDER BY captured_at, crawl_session) AS crawl_date,
        list(strftime(captured_at, '%Y-%m-%dT%H:%M:%SZ') ORDER BY captured_at, crawl_session) AS page_downl_date
    FROM windowed_captures GROUP BY ALL
)
SELECT window_from, active AS archive_active, corpus AS archive_corpus, mime_type AS archive_mime_type,
    client_country AS archive_country, client_lang AS archive_lang,
    crawl_id, crawl_date, crawl_date[1] AS crawl_date_first, crawl_date[-1] AS crawl_date_last,
    content AS page_downl_id, page_downl_date,
    page_downl_date[1] AS page_downl_date_first, page_downl_date[-1] AS page_downl_date_last,
    page_domain, url AS page_url, page_url_id, page_space,
    page_title, page_description, page_published_date, page_publisher
FROM versions JOIN histories USING (window_from, content) JOIN page_headers USING (content) JOIN url_parts USING (url)
