WITH RECURSIVE ties AS (
    SELECT domain, author, replied_to AS other, n_replies AS weight FROM author_replies
    UNION ALL SELECT domain, replied_to, author, n_replies FROM author_replies
), votes AS (
    SELECT * FROM ties UNION ALL SELECT DISTINCT domain, author, author, 1 FROM ties
), labelled AS (
    SELECT DISTINCT 0 AS step, domain, author, author AS community FROM ties
    UNION ALL
    SELECT step + 1, domain, author, first(community ORDER BY support DESC, community)
    FROM (
        SELECT step, v.domain, v.author, community, sum(weight) AS support
        FROM votes v JOIN labelled l ON l.domain = v.domain AND l.author = v.other
        WHERE step < 10 GROUP BY ALL
    )
    GROUP BY step, domain, author
)
SELECT domain, author, community, count(*) OVER (PARTITION BY domain, community) AS community_size
FROM labelled
WHERE step = 10
