SELECT site, sha256(frag_text) AS frag_text_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
    first(url ORDER BY captured_at, url) AS first_url,
    count(DISTINCT content) AS n_contents, count(DISTINCT url) AS n_urls
FROM captures JOIN reply_fragments USING (content)
WHERE active AND frag_text IS NOT NULL
GROUP BY ALL
