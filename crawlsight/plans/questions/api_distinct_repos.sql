SELECT count(DISTINCT repo) AS n_values, count(DISTINCT nullif(repo, '')) AS n_repos
FROM stored_records
WHERE is_api
