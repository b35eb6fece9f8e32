WITH numbers AS (
    SELECT site,
        CASE WHEN regexp_full_match(trim(level, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(level AS DOUBLE)) THEN try_cast(level AS DOUBLE) END AS depth
    FROM captures
)
SELECT site, count(*) AS n_captures, count(depth) AS n_numeric,
    min(depth) AS min_level, max(depth) AS max_level, avg(depth) AS mean_level
FROM numbers
GROUP BY site
