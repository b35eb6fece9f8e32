SELECT event_id, title, min(event_date) AS event_date, max(event_date) AS latest_date,
    first(url ORDER BY event_date, url) AS url, count(DISTINCT content) AS n_contents, count(DISTINCT url) AS n_urls,
    count(DISTINCT domain) AS n_domains
FROM page_events LEFT JOIN url_domains USING (url)
GROUP BY event_id, title
