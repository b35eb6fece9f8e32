WITH alive AS (
    SELECT url, site, captured_at AS last_alive, content AS last_content FROM captures WHERE active
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, crawl_session DESC, record_id DESC) = 1
), gone AS (
    SELECT a.*, min(captured_at) AS gone_since, count(DISTINCT capture_day) AS n_failed_days
    FROM alive a JOIN captures c ON c.url = a.url AND captured_at > last_alive
    GROUP BY ALL
)
SELECT *, last_content IN (SELECT content FROM page_bodies) AS is_preserved FROM gone WHERE n_failed_days >= 3
