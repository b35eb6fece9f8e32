WITH firsts AS (
    SELECT content, site, url, captured_at AS first_captured FROM captures
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY captured_at, crawl_session, record_id) = 1
)
SELECT content, frag_index, site, url, sha256(frag_text) AS frag_text_id, first_captured,
    coalesce(frag_date[1], page_published_date, first_captured) AS best_date,
    CASE WHEN len(frag_date) > 0 THEN 1 WHEN page_published_date IS NOT NULL THEN 2 ELSE 3 END AS date_level
FROM reply_fragments JOIN firsts USING (content) JOIN page_headers USING (content)
