SELECT content, count(*) AS n_captures, octet_length(payload) AS n_bytes, sha256(payload) AS payload_sha
FROM selected_captures LEFT JOIN page_bodies USING (content)
GROUP BY ALL
