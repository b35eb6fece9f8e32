WITH held AS (
    SELECT site, content, count(*) AS n, count(*) OVER (PARTITION BY content) AS n_sites
    FROM captures GROUP BY site, content
), sized AS (SELECT *, coalesce(octet_length(payload), 0) AS size FROM held LEFT JOIN page_bodies USING (content))
SELECT site, count(*) AS n_contents, sum(n * size)::BIGINT AS bytes_fetched, sum(size)::BIGINT AS bytes_stored,
    sum(CASE WHEN n_sites = 1 THEN size ELSE 0 END)::BIGINT AS bytes_exclusive
FROM sized
GROUP BY site
