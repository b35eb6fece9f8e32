WITH pairs AS (
    SELECT crawl_session, lag(crawl_session) OVER (PARTITION BY site ORDER BY crawled_at) AS previous_session
    FROM session_summaries
    QUALIFY previous_session IS NOT NULL
), held AS (
    SELECT crawl_session, url, last(content ORDER BY captured_at, record_id) AS content
    FROM captures WHERE active GROUP BY ALL
), held_before AS (
    SELECT p.crawl_session, url, content AS earlier FROM pairs p JOIN held h ON h.crawl_session = previous_session
), compared AS (SELECT * FROM held FULL JOIN held_before USING (crawl_session, url))
SELECT crawl_session, previous_session,
    count(content) FILTER (earlier IS NULL) AS n_added, count(earlier) FILTER (content IS NULL) AS n_gone,
    count(*) FILTER (content <> earlier) AS n_changed, count(*) FILTER (content = earlier) AS n_same
FROM pairs LEFT JOIN compared USING (crawl_session)
GROUP BY ALL
