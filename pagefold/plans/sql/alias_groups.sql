WITH RECURSIVE served AS (
    SELECT url, content FROM captures WHERE active GROUP BY url, content
    QUALIFY count(*) OVER (PARTITION BY content) <= 100
), ties AS (
    SELECT DISTINCT a.url AS here, b.url AS there FROM served a JOIN served b USING (content)
), reach AS (
    SELECT url, url AS member FROM captures WHERE active
    UNION
    SELECT url, there FROM reach JOIN ties ON here = member
)
SELECT url, min(member) AS group_url, count(*) AS group_size FROM reach GROUP BY url
