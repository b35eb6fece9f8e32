WITH split AS (
    SELECT DISTINCT record_id, captured_at, url, content, active, page_domain,
        lower(regexp_extract(url, '://[^/?#]*([^#]*)', 1)) AS path
    FROM captures JOIN url_parts USING (url)
), keyed AS (
    SELECT *, IF(page_domain <> '',
        array_to_string(list_reverse(string_split(page_domain, '.')), ',') || IF(path LIKE '/%', ')', ')/') || path,
        lower(url)) AS url_key
    FROM split
)
SELECT record_id, row_number() OVER (ORDER BY url_key, captured_at, record_id) AS line_no,
    url_key, captured_at, url, content, active, octet_length(payload) AS n_bytes
FROM keyed LEFT JOIN page_bodies USING (content)
