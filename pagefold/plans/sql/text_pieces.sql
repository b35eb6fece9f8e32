WITH cut AS (
    SELECT is_loose, content, string_split_regex(
        regexp_replace(html,
            '(?is)<!--.*?-->|<head(?:\s[^>]*)?>.*?</head\s*>'
            || '|<script(?:\s[^>]*)?>.*?</script\s*>|<style(?:\s[^>]*)?>.*?</style\s*>', '', 'g'),
        '(?i)</?(?:p|div|h[1-6]|li|ul|ol|article|section|nav|footer|header|body|html|br|table|tr|td)(?:\s[^>]*)?/?>'
    ) AS parts
    FROM html_texts
), placed AS (
    SELECT is_loose, content, unnest(parts) AS piece, generate_subscripts(parts, 1) - 1 AS frag_offset FROM cut
), cleaned AS (
    SELECT *, piece.regexp_replace('<[^>]*>', '', 'g').regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&') AS frag_text
    FROM placed
)
SELECT *, (row_number() OVER (PARTITION BY is_loose, content ORDER BY frag_offset) - 1)::INT AS frag_index,
    regexp_extract_all(piece, '<[A-Za-z][^>]*>') AS tags,
    flatten([regexp_extract_all(t, '(?i)\sdatetime="([^"]*)"', 1) FOR t IN tags]) AS date_texts
FROM cleaned
WHERE frag_text <> ''
