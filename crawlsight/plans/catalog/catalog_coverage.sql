SELECT name, n_entries, count(record_id) AS n_records,
    count(*) FILTER (contains(rest, 'Failed')) AS n_failed,
    count(DISTINCT download_id) AS n_clients, max(logged_at) AS last_at
FROM (SELECT name, count(*) AS n_entries FROM repo_catalog WHERE name <> '' GROUP BY name)
LEFT JOIN stored_records USING (name)
GROUP BY ALL
