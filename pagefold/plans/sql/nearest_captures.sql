SELECT source_url, target_url, first_seen, content AS target_content, captured_at AS target_captured,
    date_diff('second', first_seen, captured_at) AS drift_seconds
FROM resolved_links LEFT JOIN captures ON url = target_url AND active
QUALIFY row_number() OVER (
    PARTITION BY source_url, target_url ORDER BY abs(drift_seconds), captured_at, crawl_session, record_id
) = 1
