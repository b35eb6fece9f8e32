WITH copies AS (
    SELECT record_id AS content, count(*) AS n_copies, count(*) FILTER (sha256(payload) = record_id) AS n_sound
    FROM data_records WHERE kind = 'data' GROUP BY ALL
), named AS (SELECT content, count(*) AS n_captures FROM captures GROUP BY ALL)
SELECT content, coalesce(n_captures, 0) AS n_captures, coalesce(n_copies, 0) AS n_copies,
    coalesce(n_sound, 0) AS n_sound,
    CASE WHEN copies.n_copies IS NULL THEN 'missing' WHEN copies.n_sound = 0 THEN 'damaged'
         WHEN named.n_captures IS NULL THEN 'orphan' ELSE 'ok' END AS status
FROM copies FULL JOIN named USING (content)
