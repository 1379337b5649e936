SELECT record_id, repo FROM stored_records
