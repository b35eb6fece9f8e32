WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY content ORDER BY captured_at, crawl_session, record_id) = 1 AS is_new
    FROM captures
)
SELECT crawl_session, site, crawled_at, count(*) AS n_captures, count(*) FILTER (NOT active) AS n_inactive,
    count(DISTINCT url) AS n_urls, min(captured_at) AS first_captured, max(captured_at) AS last_captured,
    count(*) FILTER (is_new) AS n_new_contents,
    date_diff('second', lag(crawled_at) OVER (PARTITION BY site ORDER BY crawled_at), crawled_at) AS gap_seconds
FROM marked
GROUP BY crawl_session, site, crawled_at
