SELECT log_date, repo, count(*) AS n_records, count(*) FILTER (opens_failed) AS n_failed,
    max(logged_at) AS last_at
FROM all_records
WHERE is_api AND repo <> ''
GROUP BY ALL
