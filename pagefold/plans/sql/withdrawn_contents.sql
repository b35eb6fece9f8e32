WITH counted AS (
    SELECT content, count(*) FILTER (lower(site) = 'zorvanel.example') AS n_removed, count(*) - n_removed AS n_kept
    FROM captures GROUP BY content
), last_kept AS (
    SELECT content, window_from, url AS page_url FROM windowed_captures WHERE lower(site) != 'zorvanel.example'
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY captured_at DESC, crawl_session DESC, record_id DESC) = 1
), still_indexed AS (
    SELECT content, window_from, page_url
    FROM last_kept JOIN reply_fragments USING (content) SEMI JOIN page_bodies USING (content)
    QUALIFY row_number() OVER (PARTITION BY content || frag_index ORDER BY window_from DESC, content DESC) = 1
)
SELECT content, coalesce(n_removed, 0) AS n_removed, coalesce(n_kept, 0) AS n_kept,
    CASE WHEN had_page IS NULL THEN 'none' WHEN counted.n_kept = 0 THEN 'deleted' ELSE 'kept' END AS page_status,
    coalesce(n_documents, 0) AS n_documents, window_from, page_url
FROM counted
FULL JOIN (SELECT content, true AS had_page FROM page_bodies) USING (content)
LEFT JOIN (
    SELECT content, window_from, page_url, count(*) AS n_documents FROM still_indexed GROUP BY ALL
) USING (content)
