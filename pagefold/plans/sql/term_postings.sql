WITH split AS (SELECT id, regexp_extract_all(lower(frag_text), '[\pL\p{Nd}]+') AS terms FROM current_documents)
SELECT term, id, list(place ORDER BY place) AS positions, count(*)::INT AS tf, count(*) OVER (PARTITION BY term) AS df
FROM (SELECT id, unnest(terms) AS term, (generate_subscripts(terms, 1) - 1)::INT AS place FROM split)
GROUP BY term, id
