SELECT content, (place - 1)::INT AS frag_index,
    json_extract_string(o, '$.type[*]') AS frag_type,
    json_extract_string(o, '$.author[*]') AS frag_author,
    json_extract_string(o, '$.href[*]') AS frag_href,
    json_extract_string(o, '$.node[*]') AS frag_node,
    json_extract_string(o, '$.nodeId[*]') AS frag_node_id,
    json_extract_string(o, '$.date[*]') AS date_texts,
    json_extract_string(o, '$.ratio')::DOUBLE AS frag_ratio,
    json_extract_string(o, '$.offset')::BIGINT AS frag_offset,
    json_extract_string(o, '$.text') AS frag_text
FROM (
    SELECT content, unnest(objects) AS o, generate_subscripts(objects, 1) AS place FROM checked_replies WHERE is_usable
)
