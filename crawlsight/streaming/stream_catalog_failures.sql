SELECT name, count(*) AS n_pairs, count(*) FILTER (contains(rest, 'Failed')) AS n_failed,
    max(logged_at) FILTER (contains(rest, 'Failed')) AS last_failed_at
FROM join_logs_catalog
GROUP BY name
