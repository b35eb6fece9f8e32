WITH dates AS (
    SELECT content, frag_index, list(parsed ORDER BY place) AS instants
    FROM (
        SELECT content, frag_index, unnest(date_texts) AS raw, generate_subscripts(date_texts, 1) AS place
        FROM reply_objects
    ) JOIN date_instants USING (raw)
    WHERE parsed IS NOT NULL
    GROUP BY ALL
)
SELECT content, min(frag_index) AS frag_index, frag_type, frag_author, frag_href, frag_node, frag_node_id,
    coalesce(instants, []) AS frag_date, frag_ratio, frag_offset, frag_text
FROM reply_objects LEFT JOIN dates USING (content, frag_index)
GROUP BY ALL
