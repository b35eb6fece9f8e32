WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY captured_at, crawl_session, record_id) AS place
    FROM captures WHERE active
), grouped AS (
    SELECT *, place - row_number() OVER (PARTITION BY url, content ORDER BY place) AS others_before FROM placed
), runs AS (
    SELECT url, content, min(place) AS place, min(captured_at) AS valid_from, max(captured_at) AS last_seen,
        count(*) AS n_captures
    FROM grouped GROUP BY url, content, others_before
)
SELECT url, row_number() OVER history AS version_no, content, valid_from, last_seen,
    lead(valid_from) OVER history AS valid_to, n_captures,
    place > min(place) OVER (PARTITION BY url, content) AS is_return
FROM runs
WINDOW history AS (PARTITION BY url ORDER BY place)
