WITH all_edges AS MATERIALIZED (
    SELECT s.domain AS source_domain, t.domain AS target_domain, count(*) AS n_links,
        count(DISTINCT source_url) AS n_source_urls, min(first_seen) AS first_seen, max(last_seen) AS last_seen
    FROM resolved_links JOIN url_domains s ON s.url = source_url JOIN url_domains t ON t.url = target_url
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT * FROM all_edges b WHERE b.source_domain = a.target_domain AND b.target_domain = a.source_domain
) AS is_mutual
FROM all_edges a
WHERE source_domain <> target_domain AND source_domain <> '' AND target_domain <> ''
