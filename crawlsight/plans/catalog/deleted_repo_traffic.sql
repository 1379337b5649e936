SELECT repo, count(*) AS n_wasted, count(*) FILTER (opens_failed) AS n_failed,
    min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (
    SELECT DISTINCT record_id, repo, opens_failed, logged_at
    FROM stored_records
    JOIN catalog_entries USING (repo)
    WHERE is_api AND repo <> '' AND updated_time <= logged_at
    QUALIFY updated_time = max(updated_time) OVER (PARTITION BY record_id) AND deleted = '1'
)
GROUP BY repo
