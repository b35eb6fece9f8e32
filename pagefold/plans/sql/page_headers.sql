SELECT content,
    max(value) FILTER (field = 'title') AS page_title,
    max(value) FILTER (field = 'description') AS page_description,
    max(value) FILTER (field = 'publisher') AS page_publisher,
    max(parsed) FILTER (field = 'published') AS page_published_date
FROM header_values LEFT JOIN date_instants ON raw = value
WHERE NOT is_loose
GROUP BY content
