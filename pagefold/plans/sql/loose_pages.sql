WITH grouped AS (
    SELECT sha256(html) AS content, strlen(html) AS n_bytes, count(*) AS n_files, first(url ORDER BY page_id) AS url
    FROM pages WHERE html <> '' GROUP BY html
)
SELECT g.*,
    (SELECT value FROM header_values h WHERE is_loose AND field = 'title' AND h.content = g.content) AS page_title,
    (SELECT count(*) FROM text_pieces p WHERE is_loose AND p.content = g.content) AS n_fragments
FROM grouped g
