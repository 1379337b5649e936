SELECT repo, count(*) AS n_records, count(DISTINCT download_id) AS n_clients,
    max(logged_at) AS last_at
FROM stored_records AS record
WHERE name <> '' AND NOT EXISTS (FROM repo_catalog WHERE name = record.name)
GROUP BY repo
