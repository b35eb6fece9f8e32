SELECT config_name, place::INT AS window_no, job_type, days[place] AS window_from, days[place + 1] AS window_to,
    list_unique(sites)::INT AS n_sites, problem
FROM (SELECT *, unnest(range(1, len(days))) AS place FROM checked_configs WHERE problem IS NULL)
UNION ALL BY NAME
SELECT config_name, 0 AS window_no, problem FROM checked_configs WHERE problem IS NOT NULL
