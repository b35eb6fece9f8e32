SELECT domain, author, count(DISTINCT (posted_at, text)) AS n_posts, count(DISTINCT url) AS n_threads,
    count(DISTINCT url) FILTER (post_no = 1) AS n_opened, min(posted_at) AS first_post, max(posted_at) AS last_post,
    count(DISTINCT posted_at::DATE) AS n_active_days,
    rank() OVER (PARTITION BY domain ORDER BY count(DISTINCT (posted_at, text)) DESC) AS domain_rank
FROM thread_posts
GROUP BY domain, author
