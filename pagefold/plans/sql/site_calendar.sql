WITH calendar AS (
    SELECT site, unnest(range(DATE '2010-04-01', DATE '2011-03-01', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT site FROM captures)
), crawled AS (
    SELECT site, capture_day AS day, count(DISTINCT url) AS n_urls, bool_or(active) AS is_up FROM captures GROUP BY ALL
)
SELECT c.site, c.day, coalesce(n_urls, 0) AS n_urls,
    CASE WHEN is_up THEN 'up' WHEN NOT is_up THEN 'down' ELSE 'unseen' END AS status,
    (c.day - (SELECT max(u.day) FROM crawled u WHERE u.site = c.site AND u.is_up AND u.day <= c.day))::INT
        AS days_since_up
FROM calendar c LEFT JOIN crawled USING (site, day)
