SELECT as_of, url, content, captured_at, (as_of - capture_day)::INT AS age_days
FROM captures JOIN (SELECT DISTINCT unnest([window_from, window_to]) AS as_of FROM standard_windows)
    ON capture_day < as_of
QUALIFY active
    AND row_number() OVER (PARTITION BY as_of, url ORDER BY captured_at DESC, crawl_session DESC, record_id DESC) = 1
