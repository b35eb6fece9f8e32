-- RFC 3986, section 5.2. Dot segments are removed one at a time, always the leftmost.
WITH RECURSIVE written AS (
    SELECT split_part(url, '#', 1) AS source_url, split_part(unnest(frag_href), '#', 1) AS href, content, captured_at
    FROM captures JOIN reply_fragments USING (content)
    WHERE active AND regexp_matches(url, '^https?://')
), parts AS (
    SELECT source_url, href,
        regexp_extract(source_url, '(?s)^([^:/?]+:|)(//[^/?]*|)([^?]*)(.*)', ['scheme', 'host', 'path', 'query']) AS b,
        regexp_extract(href, '(?s)^([^:/?]+:|)(//[^/?]*|)([^?]*)(.*)', ['scheme', 'host', 'path', 'query']) AS r
    FROM (SELECT DISTINCT source_url, href FROM written)
), walked AS (
    SELECT source_url, href, r.scheme || r.host || r.path = '' AS keeps_path,
        CASE WHEN r.scheme <> '' THEN r.scheme || r.host WHEN r.host <> '' THEN b.scheme || r.host
             ELSE b.scheme || b.host END AS origin,
        CASE WHEN r.scheme || r.host <> '' OR starts_with(r.path, '/') THEN r.path
             WHEN r.path = '' THEN b.path
             WHEN b.path = '' THEN '/' || r.path
             ELSE regexp_replace(b.path, '[^/]*$', '') || r.path END AS path,
        CASE WHEN href = '' THEN b.query ELSE r.query END AS query
    FROM parts
    UNION ALL
    SELECT source_url, href, keeps_path, origin,
        CASE WHEN m.dots = '.' THEN m.head ELSE regexp_replace(m.head, '/[^/]*$', '') END || '/' || m.tail, query
    FROM (
        SELECT *, regexp_extract(path, '(?s)^(.*?)/(\.\.?)(?:/|$)(.*)', ['head', 'dots', 'tail']) AS m
        FROM walked WHERE NOT keeps_path AND regexp_matches(path, '/\.\.?(/|$)')
    )
), targets AS (
    SELECT source_url, href, origin || path || query AS target_url
    FROM walked WHERE keeps_path OR NOT regexp_matches(path, '/\.\.?(/|$)')
)
SELECT source_url, target_url, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
    count(DISTINCT content) AS n_contents
FROM written JOIN targets USING (source_url, href)
WHERE regexp_matches(target_url, '^https?://') AND target_url <> source_url
GROUP BY ALL
