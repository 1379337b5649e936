SELECT * FROM load_logs
