SELECT name, count(*) AS n_pairs, count(*) FILTER (confirmed) AS n_confirmed_pairs,
    count(DISTINCT record_id) AS n_records,
    n_records - count(DISTINCT record_id) FILTER (confirmed) AS n_foreign_records
FROM (SELECT *, ends_with(url, '/repos/' || repo) AS confirmed FROM join_logs_catalog)
GROUP BY name
