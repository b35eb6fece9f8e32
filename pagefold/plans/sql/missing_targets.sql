WITH demand AS (
    SELECT target_url, t.domain AS target_domain, count(DISTINCT s.domain) AS n_domains,
        count(DISTINCT source_url) AS n_urls
    FROM resolved_links JOIN url_domains s ON s.url = source_url JOIN url_domains t ON t.url = target_url
    WHERE target_url NOT IN (SELECT url FROM captures WHERE active)
    GROUP BY ALL
)
SELECT target_url, target_domain,
    (row_number() OVER (PARTITION BY target_domain ORDER BY n_domains DESC, n_urls DESC, target_url))::INT AS place,
    n_domains, n_urls, target_url IN (SELECT url FROM captures) AS was_tried
FROM demand
QUALIFY place <= 20
