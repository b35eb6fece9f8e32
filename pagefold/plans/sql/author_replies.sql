WITH edges AS (
    SELECT p.domain, p.author, q.author AS replied_to, count(DISTINCT (p.posted_at, p.text)) AS n_replies,
        min(p.posted_at) AS first_reply, max(p.posted_at) AS last_reply
    FROM thread_posts p JOIN thread_posts q ON q.url = p.url AND q.post_no = p.post_no - 1 AND q.author <> p.author
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT * FROM edges b WHERE b.domain = a.domain AND b.author = a.replied_to AND b.replied_to = a.author
) AS is_mutual
FROM edges a
