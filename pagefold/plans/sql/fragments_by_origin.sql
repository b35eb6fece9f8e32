SELECT 'service' AS origin, * FROM reply_fragments
UNION ALL BY NAME
SELECT 'html' AS origin, * FROM fragment_texts JOIN fragment_markup USING (content, frag_index)
