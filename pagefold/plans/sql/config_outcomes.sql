WITH contents AS (
    SELECT DISTINCT config_name, window_from, k.job_type, content
    FROM config_windows JOIN checked_configs k USING (config_name)
    JOIN captures c ON capture_day >= window_from AND capture_day < window_to
    WHERE (len([s FOR s IN sites IF s <> '']) = 0 OR list_contains(sites, site))
        AND CASE WHEN k.job_type = 'meta' THEN c.url = k.url ELSE NOT contains(c.url, '/forum/archive/') END
), yields AS (
    SELECT 'fragments' AS job_type, content FROM reply_fragments JOIN page_headers USING (content)
    UNION ALL
    SELECT DISTINCT 'events', content FROM reply_fragments JOIN page_headers USING (content)
    WHERE page_title IS NOT NULL AND len(frag_date) > 0
    UNION ALL
    SELECT DISTINCT 'meta', content FROM captures
), written AS (SELECT config_name, window_from, content FROM contents JOIN yields USING (job_type, content))
SELECT config_name, window_from, window_to, job_type, count(content) AS n_rows
FROM config_windows LEFT JOIN written USING (config_name, window_from)
WHERE problem IS NULL
GROUP BY ALL
