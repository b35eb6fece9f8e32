-- Archived pages and loose files, which are read by the same rules.
SELECT false AS is_loose, content, html FROM decoded_pages
UNION ALL
SELECT DISTINCT true, sha256(html), html FROM pages WHERE html <> ''
