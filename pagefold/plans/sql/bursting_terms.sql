WITH texts AS (
    SELECT frag_text, date_trunc('week', min(frag_date[1]))::DATE AS week
    FROM reply_fragments WHERE frag_text IS NOT NULL AND len(frag_date) > 0 GROUP BY ALL
), uses AS (
    SELECT term, week, count(*) AS n_texts
    FROM (SELECT week, unnest(list_distinct(regexp_extract_all(lower(frag_text), '[\pL\p{Nd}]+'))) AS term FROM texts)
    GROUP BY ALL
), compared AS (
    SELECT *,
        (SELECT count(*) FROM texts t WHERE t.week = u.week) AS week_texts,
        (SELECT coalesce(sum(e.n_texts), 0)::BIGINT FROM uses e
         WHERE e.term = u.term AND e.week BETWEEN u.week - 56 AND u.week - 1) AS n_before,
        (SELECT count(*) FROM texts t WHERE t.week BETWEEN u.week - 56 AND u.week - 1) AS texts_before
    FROM uses u
    WHERE n_texts >= 5
)
SELECT *, n_texts * (texts_before + 1) / (week_texts * (n_before + 1)) AS lift FROM compared WHERE lift >= 3
