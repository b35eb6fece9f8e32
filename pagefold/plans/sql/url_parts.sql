SELECT DISTINCT url, sha256(url) AS page_url_id, domain AS page_domain,
    CASE WHEN domain IS NOT NULL THEN split_part(regexp_extract(url, '^[^?#]*'), '/', 4) END AS page_space
FROM captures LEFT JOIN url_domains USING (url)
