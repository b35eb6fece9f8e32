SELECT record_id, reason,
    CASE reason WHEN 'kind' THEN kind WHEN 'content' THEN content WHEN 'url' THEN url
        WHEN 'crawl_session' THEN crawl_session ELSE date END AS bad_value
FROM checked_records
WHERE line_id IS NULL AND reason IS NOT NULL AND kind IS DISTINCT FROM 'header'
