SELECT * FROM log_records WHERE download_id = 22
