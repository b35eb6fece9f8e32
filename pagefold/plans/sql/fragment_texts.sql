SELECT content, frag_index, frag_offset, frag_text, length(frag_text) / length(piece) AS frag_ratio
FROM text_pieces
WHERE NOT is_loose
