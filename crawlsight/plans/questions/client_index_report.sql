SELECT unnest(['scan', 'index']) AS method, count(*) AS n_records,
    count(DISTINCT repo) AS n_values, count(DISTINCT nullif(repo, '')) AS n_repos
FROM new_records
WHERE download_id = 22
