WITH RECURSIVE reached(url, depth, parent_url) USING KEY (url) AS (
    SELECT DISTINCT source_url, 0, NULL::VARCHAR FROM resolved_links
    WHERE len(string_split(source_url, '/')) = 4 AND ends_with(source_url, '/') AND NOT contains(source_url, '?')
    UNION ALL
    SELECT target_url, min(depth) + 1, min(source_url)
    FROM reached JOIN resolved_links ON source_url = url
    WHERE target_url NOT IN (SELECT url FROM recurring.reached)
    GROUP BY target_url
)
SELECT url, depth, parent_url FROM link_degrees LEFT JOIN reached USING (url)
