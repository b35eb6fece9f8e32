SELECT id, window_from, page_downl_id, page_url, archive_active, archive_country,
    page_downl_date_first, page_downl_date_last, len(page_downl_date) AS n_captures,
    page_title, frag_text, frag_text_id, frag_date_level
FROM fragment_documents
QUALIFY row_number() OVER (PARTITION BY id ORDER BY window_from DESC, page_downl_id DESC) = 1
