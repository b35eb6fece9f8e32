WITH titled AS (
    SELECT event_id, event_date, list_distinct(regexp_extract_all(lower(title), '[\pL\p{Nd}]+')) AS terms
    FROM merged_events WHERE len(terms) > 0
)
SELECT a.event_id AS event_a, b.event_id AS event_b,
    len(list_intersect(a.terms, b.terms)) / list_unique(a.terms || b.terms) AS similarity
FROM titled a JOIN titled b ON b.event_date BETWEEN a.event_date - INTERVAL 7 DAY AND a.event_date + INTERVAL 7 DAY
WHERE a.event_id < b.event_id AND similarity >= 0.7
