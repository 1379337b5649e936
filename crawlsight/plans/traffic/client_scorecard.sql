WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY download_id, repo) AS n_of_repo,
        count(*) OVER (PARTITION BY download_id, hour) AS n_of_hour
    FROM stored_records
)
SELECT download_id, count(*) AS n_records, count(*) FILTER (debug_level = 'WARN') AS n_warn,
    count(*) FILTER (is_api) AS n_api, count(*) FILTER (is_api AND opens_failed) AS n_failed,
    n_failed / nullif(n_api, 0) AS failure_rate, count(DISTINCT nullif(repo, '')) AS n_repos,
    first(repo ORDER BY n_of_repo DESC, repo) FILTER (repo <> '') AS top_repo,
    first(hour ORDER BY n_of_hour DESC, hour) AS busiest_hour
FROM counted
GROUP BY download_id
