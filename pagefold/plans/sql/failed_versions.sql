SELECT window_from, content, url, n_captures,
    CASE WHEN payload IS NULL THEN 'no_page' WHEN is_usable IS NULL THEN 'no_reply'
         WHEN NOT is_usable THEN 'bad_reply' ELSE 'no_fragments' END AS reason
FROM versions LEFT JOIN page_bodies USING (content) LEFT JOIN checked_replies USING (content)
WHERE content NOT IN (SELECT page_downl_id FROM fragment_documents)
