WITH lags AS (
    SELECT site, date_level, date_diff('second', best_date, first_captured) AS seconds
    FROM dated_fragments WHERE date_level < 3
), listed AS (
    SELECT site, date_level, count(*) AS n_fragments, count(*) FILTER (seconds < 0) AS n_future,
        list(seconds ORDER BY seconds) FILTER (seconds >= 0) AS ordered
    FROM lags GROUP BY ALL
)
SELECT site, date_level, n_fragments, n_future, ordered[(len(ordered) + 1) // 2] AS median_lag,
    ordered[(9 * len(ordered) + 9) // 10] AS p90_lag, ordered[-1] AS max_lag
FROM listed
