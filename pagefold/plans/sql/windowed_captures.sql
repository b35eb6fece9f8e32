SELECT * FROM listed_captures JOIN standard_windows ON capture_day >= window_from AND capture_day < window_to
WHERE NOT contains(url, '/forum/archive/')
