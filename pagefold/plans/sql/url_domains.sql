-- The domain of every captured or linked URL that has one.
WITH urls AS (
    SELECT url FROM captures UNION SELECT unnest([source_url, target_url]) FROM resolved_links
)
SELECT url,
    url.regexp_extract('://([^/?#]*)', 1).regexp_replace('(?s)^.*@', '').regexp_replace(':\d+$', '').lower()
        .regexp_replace('^www\.', '') AS domain
FROM urls
WHERE regexp_matches(url, '^[A-Za-z]+://')
