SELECT log_date, count(*) FILTER (NOT is_new) AS n_stored, count(*) FILTER (is_new) AS n_appended,
    count(DISTINCT download_id) AS n_clients
FROM all_records
GROUP BY log_date
