SELECT
    CAST(3 - grouping(log_date) - grouping(retrieval_stage) - grouping(debug_level) AS INTEGER)
        AS depth,
    log_date, retrieval_stage, debug_level, count(*) AS n_records,
    count(DISTINCT download_id) AS n_clients
FROM stored_records
GROUP BY ROLLUP (log_date, retrieval_stage, debug_level)
HAVING count(*) > 0
