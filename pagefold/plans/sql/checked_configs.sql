WITH parsed AS (
    SELECT config_name, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM job_configs
), settings AS (
    SELECT *, coalesce(j ->> '$.type', 'fragments') AS job_type, j ->> '$.url' AS url,
        json_extract_string(j, '$.urlFilter[*]') AS sites,
        [try_cast(d AS DATE) FOR d IN string_split(j ->> '$.dates', ' ')] AS days
    FROM parsed
)
SELECT config_name, job_type, url, sites, days,
    CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'json'
        WHEN job_type NOT IN ('fragments', 'events', 'meta') THEN 'type'
        WHEN (regexp_full_match(j ->> '$.dates', '\d{4}-\d\d-\d\d( \d{4}-\d\d-\d\d)+')
            AND list_bool_and([coalesce(days[i] < days[i + 1], false) FOR i IN range(1, len(days))])) IS NOT TRUE
            THEN 'dates'
        WHEN (json_type(j, '$.partitionSize') = 'UBIGINT' AND (j ->> '$.partitionSize') <> '0') IS NOT TRUE
            THEN 'partition_size'
        WHEN json_type(j, '$.urlFilter') NOT IN ('NULL', 'ARRAY')
            OR list_bool_or([kind <> 'VARCHAR' FOR kind IN json_type(j, '$.urlFilter[*]')]) THEN 'sites'
        WHEN list_bool_or([
            (json_type(j, path) = 'VARCHAR' AND json_extract_string(j, path) <> '') IS NOT TRUE
            FOR path IN ['$.metaPath', '$.dataPath', '$.filePath']
        ]) THEN 'path'
        WHEN job_type = 'meta' AND (json_type(j, '$.url') = 'VARCHAR' AND url <> '') IS NOT TRUE THEN 'url'
    END AS problem
FROM settings
