SELECT date_trunc('hour', logged_at) AS window_start, retrieval_stage, count(*) AS n_records,
    count(*) FILTER (debug_level = 'WARN') AS n_warn,
    count(*) FILTER (debug_level IN ('ERROR', 'FATAL')) AS n_error
FROM load_logs
GROUP BY ALL
