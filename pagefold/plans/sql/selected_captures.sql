SELECT window_from, window_to, record_id, content, url, site, captured_at FROM windowed_captures
