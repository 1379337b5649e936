SELECT DISTINCT * FROM load_logs
