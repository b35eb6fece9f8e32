WITH authors AS (
    SELECT domain, author, date_trunc('month', min(posted_at))::DATE AS cohort FROM thread_posts GROUP BY ALL
), sized AS (SELECT *, count(*) OVER (PARTITION BY domain, cohort) AS cohort_size FROM authors)
SELECT domain, cohort, date_diff('month', cohort, posted_at)::INT AS months_after,
    count(DISTINCT author) AS n_active, cohort_size, count(DISTINCT author) / cohort_size AS share
FROM thread_posts JOIN sized USING (domain, author)
GROUP BY domain, cohort, months_after, cohort_size
