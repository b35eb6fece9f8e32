SELECT record_id AS content, count(*) AS n_copies,
    first(payload ORDER BY octet_length(payload) DESC, payload) AS payload
FROM data_records
WHERE kind = 'data' AND octet_length(payload) > 0
GROUP BY record_id
