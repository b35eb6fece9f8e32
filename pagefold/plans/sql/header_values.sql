WITH tagged AS (
    SELECT *, regexp_extract_all(html, '(?i)<meta\s[^>]*>') AS tags FROM html_texts
), raw AS (
    SELECT is_loose, content, 'title' AS field,
        regexp_extract(html, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1) AS written
    FROM tagged
    UNION ALL
    SELECT is_loose, content, field,
        regexp_extract([t FOR t IN tags IF regexp_matches(t, '(?i)\s' || mark)][1], '(?i)\scontent="([^"]*)"', 1)
    FROM tagged, (VALUES ('description', 'name="description"'), ('publisher', 'name="publisher"'),
                         ('published', 'property="article:published_time"')) AS wanted(field, mark)
)
SELECT is_loose, content, field,
    nullif(written.regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&'), '') AS value
FROM raw
