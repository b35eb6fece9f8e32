WITH dates AS (
    SELECT content, frag_index, list(parsed ORDER BY place) AS frag_date
    FROM (
        SELECT content, frag_index, unnest(date_texts) AS raw, generate_subscripts(date_texts, 1) AS place
        FROM text_pieces WHERE NOT is_loose
    ) JOIN date_instants USING (raw)
    WHERE parsed IS NOT NULL
    GROUP BY ALL
), found AS (
    SELECT content, frag_index, tags,
        flatten([regexp_extract_all(t, '(?i)\shref="([^"]*)"', 1) FOR t IN tags]) AS hrefs,
        [
            trim(regexp_replace(regexp_replace(t, '^[^>]*>', ''), '[ \t\r\n]+', ' ', 'g'), ' ')
            FOR t IN regexp_extract_all(piece, '<[A-Za-z][^>]*>[^<]*')
            IF regexp_matches(t, '^[^>]*\s(?i:rel)="author"')
        ] AS authors
    FROM text_pieces
    WHERE NOT is_loose
)
SELECT content, frag_index,
    CASE WHEN len(hrefs) > 0 THEN ['text', 'link'] ELSE ['text'] END AS frag_type,
    [replace(replace(replace(replace(a, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&')
     FOR a IN authors IF a <> ''] AS frag_author,
    coalesce(frag_date, []) AS frag_date,
    [replace(replace(replace(replace(h, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&')
     FOR h IN hrefs] AS frag_href,
    [lower(regexp_extract(t, '[A-Za-z0-9]+')) FOR t IN tags] AS frag_node,
    flatten([regexp_extract_all(t, '(?i)\sid="([^"]*)"', 1) FOR t IN tags]) AS frag_node_id
FROM found LEFT JOIN dates USING (content, frag_index)
