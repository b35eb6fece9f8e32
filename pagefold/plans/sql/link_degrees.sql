SELECT url, count(*) FILTER (NOT is_source) AS n_in, count(*) FILTER (is_source) AS n_out
FROM (SELECT unnest([source_url, target_url]) AS url, unnest([true, false]) AS is_source FROM resolved_links)
GROUP BY url
