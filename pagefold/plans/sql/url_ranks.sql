WITH RECURSIVE ranks AS (
    SELECT 0 AS step, url, 1 / count(*) OVER () AS score, n_in, n_out FROM link_degrees
    UNION ALL
    SELECT step + 1, url,
        0.15 / count(*) OVER ()
            + 0.85 * (coalesce(received, 0) + sum(if(n_out = 0, score, 0)) OVER () / count(*) OVER ()),
        n_in, n_out
    FROM ranks LEFT JOIN (
        SELECT target_url, sum(score / n_out) AS received
        FROM resolved_links JOIN ranks ON url = source_url GROUP BY ALL
    ) ON url = target_url
    WHERE step < 20
)
SELECT url, score, n_in, n_out FROM ranks WHERE step = 20
