SELECT record_id, repo, name FROM stored_records
