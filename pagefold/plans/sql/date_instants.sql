-- Every date text of pages and replies with the instant that it names, if any.
WITH written AS (
    SELECT unnest(date_texts) AS raw FROM text_pieces
    UNION SELECT unnest(date_texts) FROM reply_objects
    UNION SELECT value FROM header_values WHERE field = 'published'
), trimmed AS (SELECT raw, trim(raw, ' ') AS t FROM written)
SELECT raw,
    CASE WHEN regexp_matches(t, '^0000|/0000') THEN NULL
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ')
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]((0\d|1[0-7]):[0-5]\d|18:00)')
            THEN try_strptime(t[:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(t[20:22]::INT * 60 + (t[20] || t[24:])::INT)
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d\d/\d\d/\d{4} \d\d:\d\d') THEN try_strptime(t, '%d/%m/%Y %H:%M')
        WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}') THEN try_strptime(t, '%d/%m/%Y')
    END AS parsed
FROM trimmed
