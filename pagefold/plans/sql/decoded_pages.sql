-- An ill-formed body is cut into well-formed sequences and maximal ill-formed subparts, which become U+FFFD.
SELECT content, n_copies, octet_length(payload) AS n_bytes, try(decode(payload)) IS NOT NULL AS valid_utf8,
    coalesce(try(decode(payload)), array_to_string([
        coalesce(try(decode(unhex(part))), chr(65533))
        FOR part IN regexp_extract_all(hex(payload),
            '(?:[0-7].)+'
            || '|(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}'
            || '|..')
    ], '')) AS html
FROM page_bodies
