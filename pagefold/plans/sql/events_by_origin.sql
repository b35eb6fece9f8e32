WITH dated AS (SELECT origin, content, min(frag_date[1]) AS event_date FROM fragments_by_origin GROUP BY ALL)
SELECT origin, window_from, content, sha256(page_title) AS event_id, page_title AS title, url, event_date,
    concat_ws(';', event_id, replace(title, ';', ','), url, strftime(event_date, '%Y-%m-%dT%H:%M:%SZ')) AS line
FROM versions JOIN page_headers USING (content) JOIN dated USING (content)
WHERE page_title IS NOT NULL AND event_date IS NOT NULL
