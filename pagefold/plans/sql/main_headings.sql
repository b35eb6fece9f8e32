SELECT content, regexp_matches(html, '(?i)</html>') AS parsed,
    CASE WHEN parsed THEN regexp_extract_all(html, '(?is)<h1>(.*?)</h1>', 1) END AS texts
FROM decoded_pages
