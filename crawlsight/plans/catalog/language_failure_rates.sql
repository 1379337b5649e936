SELECT language, count(*) AS n_records, count(DISTINCT name) AS n_names,
    count(*) FILTER (contains(rest, 'Failed')) AS n_failed, n_failed / n_records AS failure_rate
FROM (SELECT DISTINCT language, record_id, name, rest FROM join_logs_catalog)
GROUP BY language
