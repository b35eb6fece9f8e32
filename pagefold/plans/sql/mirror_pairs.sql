WITH held AS (
    SELECT site, content FROM captures WHERE active GROUP BY site, content
    QUALIFY count(*) OVER (PARTITION BY content) <= 20
), sized AS (SELECT *, count(*) OVER (PARTITION BY site) AS n FROM held)
SELECT a.site AS site_a, b.site AS site_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
    count(*) / least(a.n, b.n) AS overlap
FROM sized a JOIN sized b ON a.content = b.content AND a.site < b.site
GROUP BY a.site, b.site, a.n, b.n
