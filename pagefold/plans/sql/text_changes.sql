WITH texts AS (
    SELECT content, list(DISTINCT frag_text) AS shown FROM reply_fragments WHERE frag_text IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT *, lag(content) OVER (PARTITION BY url ORDER BY version_no) AS previous_content FROM url_runs
)
SELECT url, version_no, c.content, previous_content, valid_from AS changed_at,
    len([t FOR t IN later.shown IF NOT list_contains(earlier.shown, t)]) AS n_added,
    len([t FOR t IN earlier.shown IF NOT list_contains(later.shown, t)]) AS n_removed,
    len([t FOR t IN later.shown IF list_contains(earlier.shown, t)]) AS n_kept
FROM changes c JOIN texts later ON later.content = c.content JOIN texts earlier ON earlier.content = previous_content
