SELECT count(DISTINCT download_id) AS n FROM log_records
