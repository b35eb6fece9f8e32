WITH texts AS (
    SELECT min(id) AS id, first(page_url ORDER BY id) AS page_url,
        regexp_extract_all(lower(frag_text), '[\pL\p{Nd}]+') AS terms
    FROM current_documents GROUP BY frag_text HAVING len(terms) > 0
), sized AS (
    SELECT *, len(terms) AS size, count(*) OVER () AS n, avg(len(terms)) OVER () AS mean_size FROM texts
), counted AS (
    SELECT id, page_url, size, n, mean_size, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM sized)
    GROUP BY id, page_url, size, n, mean_size, term
), asked AS (
    SELECT DISTINCT topic_id, unnest(regexp_extract_all(lower(phrase), '[\pL\p{Nd}]+')) AS term FROM search_topics
), scored AS (
    SELECT topic_id, id, page_url,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM counted JOIN asked USING (term) GROUP BY ALL
)
SELECT topic_id, (row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 6) DESC, id))::INT AS place,
    id, page_url, score
FROM scored
QUALIFY place <= 10
