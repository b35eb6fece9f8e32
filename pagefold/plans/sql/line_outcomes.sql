WITH sorted_out AS (
    SELECT line_id,
        CASE WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
             WHEN record_id IS NULL THEN 'malformed'
             WHEN reason = 'kind' THEN 'skipped'
             WHEN reason IS NOT NULL THEN 'invalid'
             WHEN line_id > min(line_id) OVER (PARTITION BY record_id, reason) THEN 'repeat'
             ELSE 'accepted'
        END AS status
    FROM delivery_lines LEFT JOIN checked_records USING (line_id)
)
SELECT j.line_id, status, record_id, content, url, site, captured_at,
    CASE WHEN status = 'accepted' THEN coalesce(active = '1', false) END AS active
FROM sorted_out j LEFT JOIN checked_records r ON r.line_id = j.line_id AND status = 'accepted'
