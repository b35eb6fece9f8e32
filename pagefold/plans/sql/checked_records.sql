-- Every metadata record, of the archive or of a delivered line, with its times and its first fault.
WITH records AS (
    SELECT *, NULL::BIGINT AS line_id FROM meta_records
    UNION ALL BY NAME
    SELECT * FROM delivered_records
), timed AS (
    SELECT *,
        split_part(crawl_session, '@', 1) AS site,
        CASE WHEN regexp_full_match(crawl_session, '[^@]+@\d{8}T\d{6}Z') AND NOT contains(crawl_session, '@0000')
            THEN try_strptime(split_part(crawl_session, '@', 2), '%Y%m%dT%H%M%SZ') END AS crawled_at,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND NOT starts_with(date, '0000')
            THEN try_strptime(date, '%Y-%m-%dT%H:%M:%SZ') END AS captured_at
    FROM records
)
SELECT *,
    CASE WHEN kind IS DISTINCT FROM 'metadata' THEN 'kind'
         WHEN coalesce(content, '') = '' THEN 'content'
         WHEN coalesce(url, '') = '' THEN 'url'
         WHEN crawled_at IS NULL THEN 'crawl_session'
         WHEN captured_at IS NULL THEN 'date'
    END AS reason
FROM timed
