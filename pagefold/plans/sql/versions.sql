SELECT window_from, content, len(seen) AS n_captures,
    seen[1].captured_at AS first_captured, seen[-1].captured_at AS last_captured,
    seen[1].crawled_at AS first_crawled, seen[-1].crawled_at AS last_crawled,
    seen[-1].url AS url, seen[-1].active AS active, seen[-1].corpus AS corpus, seen[-1].mime_type AS mime_type,
    seen[-1].client_country AS client_country, seen[-1].client_lang AS client_lang
FROM (
    SELECT window_from, content, list(c ORDER BY captured_at, crawl_session, record_id) AS seen
    FROM windowed_captures c GROUP BY ALL
)
