-- The latest reply about each content, as a list of JSON objects, and whether it is usable.
WITH latest AS (
    SELECT content, last(reply ORDER BY reply_id) AS reply
    FROM fragment_replies WHERE content IS NOT NULL GROUP BY content
), listed AS (
    SELECT content,
        CASE WHEN json_valid(reply) THEN CASE WHEN json_type(reply) = 'ARRAY' THEN json_extract(reply, '$[*]') END END
            AS objects
    FROM latest
)
SELECT content, objects,
    objects IS NOT NULL AND NOT list_contains([
        coalesce(json_type(o, '$.date') = 'ARRAY', false)
        AND coalesce(json_type(o, '$.ratio'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND coalesce(json_type(o, '$.offset'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(o, '$.text'), 'NULL') IN ('NULL', 'VARCHAR')
        AND list_bool_and([
            coalesce(json_type(v), 'NULL') IN ('NULL', 'ARRAY')
            AND coalesce(list_bool_and([kind = 'VARCHAR' FOR kind IN json_type(v, '$[*]')]), true)
            FOR v IN json_extract(o, ['$.type', '$.author', '$.href', '$.node', '$.nodeId', '$.date'])
        ])
        FOR o IN objects
    ], false) AS is_usable
FROM listed
