-- Even steps hold hub values and odd steps authorities.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT unnest([source_domain, target_domain]) AS domain FROM domain_links
), routes AS (
    SELECT 0 AS parity, source_domain AS sender, target_domain AS receiver FROM domain_links
    UNION ALL SELECT 1, target_domain, source_domain FROM domain_links
), scores AS (
    SELECT 0 AS step, domain, 1::DOUBLE AS score FROM nodes
    UNION ALL
    SELECT step + 1, receiver, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN routes ON sender = domain AND parity = step % 2
    WHERE step < 40
    GROUP BY step, receiver
)
SELECT domain, coalesce(max(score) FILTER (step = 40), 0) AS hub,
    coalesce(max(score) FILTER (step = 39), 0) AS authority
FROM scores
GROUP BY domain
