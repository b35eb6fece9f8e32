SELECT term, week,
    (row_number() OVER (PARTITION BY term, week ORDER BY n_domains DESC, event_date, event_id))::INT AS place,
    event_id, title, event_date, count(*) OVER (PARTITION BY term, week) AS n_matches
FROM bursting_terms JOIN merged_events ON event_date::DATE >= week - 7 AND event_date::DATE < week + 7
WHERE list_contains(regexp_extract_all(lower(title), '[\pL\p{Nd}]+'), term)
QUALIFY place <= 3
