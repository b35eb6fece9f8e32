WITH seen AS (
    SELECT url, domain, frag_author[1] AS author, frag_date[1] AS posted_at, frag_text AS text,
        min(captured_at) AS first_seen, max(captured_at) AS last_seen
    FROM captures JOIN forum_urls USING (url) JOIN url_domains USING (url) JOIN reply_fragments USING (content)
    WHERE active AND is_forum AND len(frag_author) > 0 AND len(frag_date) > 0 AND frag_text IS NOT NULL
    GROUP BY ALL
)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY posted_at, author, text) AS post_no,
    domain, author, posted_at, text, first_seen, last_seen,
    last_seen < max(last_seen) OVER (PARTITION BY url) AS is_removed
FROM seen
