WITH described AS (
    SELECT url, content, coalesce(corpus, '') AS c, coalesce(lower(trim(split_part(mime_type, ';', 1), ' ')), '') AS t,
        coalesce(client_lang, '') AS l, strftime(captured_at, '%Y-%m') AS m
    FROM captures
)
SELECT grouping_id(c, t, l, m)::INT AS rolled_up, coalesce(c, '*') AS corpus, coalesce(t, '*') AS media_type,
    coalesce(l, '*') AS client_lang, coalesce(m, '*') AS month,
    count(*) AS n_captures, count(DISTINCT url) AS n_urls, count(DISTINCT content) AS n_contents
FROM described
GROUP BY CUBE (c, t, l, m)
HAVING count(*) > 0
