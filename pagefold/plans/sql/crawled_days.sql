SELECT site, capture_day AS day, count(DISTINCT url) AS n_urls, bool_or(active) AS is_up
FROM listed_captures
GROUP BY ALL
