WITH texts AS (
    SELECT site, frag_text_id, min(date_level) AS best_level,
        date_trunc('month', first(best_date ORDER BY date_level, best_date))::DATE AS written,
        date_trunc('month', min(first_captured))::DATE AS archived
    FROM dated_fragments WHERE frag_text_id IS NOT NULL GROUP BY ALL
), months AS (SELECT DISTINCT site, unnest([written, archived]) AS month FROM texts)
SELECT site, month, count(*) FILTER (written = month) AS n_written,
    count(*) FILTER (written = month AND best_level = 1) AS n_self_dated,
    count(*) FILTER (archived = month) AS n_archived,
    count(*) FILTER (written <= month) - count(*) FILTER (archived <= month) AS backlog
FROM months JOIN texts USING (site)
GROUP BY site, month
