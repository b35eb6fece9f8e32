WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY window_from, content ORDER BY captured_at, crawl_session) - 1 AS place
    FROM windowed_captures
)
SELECT window_from, content, min(place) AS place, captured_at, crawl_session, crawled_at, count(*) AS n_captures
FROM placed
GROUP BY ALL
