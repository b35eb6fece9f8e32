-- The record in every well-formed delivered line.
WITH parsed AS (SELECT line_id, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM delivery_lines)
SELECT line_id,
    j ->> '$.record_id' AS record_id,
    j ->> '$.kind' AS kind,
    j ->> '$.metadata.content' AS content,
    j ->> '$.metadata.url' AS url,
    j ->> '$.metadata.crawl_session' AS crawl_session,
    j ->> '$.metadata.date' AS date,
    j ->> '$.metadata.active' AS active
FROM parsed
WHERE json_type(j, '$.record_id') = 'VARCHAR' AND (j ->> '$.record_id') <> ''
    AND coalesce(json_type(j, '$.kind'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.metadata'), 'NULL') IN ('NULL', 'OBJECT')
    AND list_bool_and([
        coalesce(json_type(j, '$.metadata.' || field), 'NULL') IN ('NULL', 'VARCHAR')
        FOR field IN ['content', 'url', 'crawl_session', 'date', 'active', 'corpus', 'type', 'client_country',
                      'client_lang', 'level']
    ])
