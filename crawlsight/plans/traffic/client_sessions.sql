SELECT download_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
    count(*) AS n_records, count(*) FILTER (is_api AND opens_failed) AS n_failed,
    count(DISTINCT nullif(repo, '')) AS n_repos
FROM session_records
WHERE NOT is_new
GROUP BY download_id, session
