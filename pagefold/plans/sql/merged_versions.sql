-- The version table as a rebuild from all archived and delivered records would give it.
WITH records AS (
    SELECT DISTINCT record_id, content, url, crawl_session, captured_at, active, false AS is_added FROM captures
    UNION ALL
    SELECT o.record_id, o.content, o.url, r.crawl_session, o.captured_at, o.active, true
    FROM line_outcomes o JOIN checked_records r USING (line_id)
    WHERE status = 'accepted' AND o.record_id NOT IN (SELECT record_id FROM captures)
)
SELECT content, count(*) AS n_captures, count(*) FILTER (is_added) AS n_added,
    min(captured_at) AS first_captured, max(captured_at) AS last_captured,
    last(url ORDER BY captured_at, crawl_session, record_id) AS url,
    last(active ORDER BY captured_at, crawl_session, record_id) AS active,
    CASE WHEN bool_and(is_added) THEN 'inserted' WHEN bool_or(is_added) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM records
GROUP BY content
