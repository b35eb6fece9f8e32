SELECT origin, page_downl_id || frag_index AS id, d.*,
    frag_type, frag_author, frag_date, frag_date[1] AS frag_date_first,
    frag_href, [sha256(href) FOR href IN frag_href] AS frag_href_id,
    frag_ratio, frag_node, frag_offset, frag_text, sha256(frag_text) AS frag_text_id,
    CASE WHEN len(frag_date) > 0 THEN '1' WHEN page_published_date IS NOT NULL THEN '2' ELSE '3' END AS frag_date_level
FROM page_documents d JOIN fragments_by_origin ON content = page_downl_id
