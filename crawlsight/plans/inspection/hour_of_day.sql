SELECT record_id, logged_at, hour FROM stored_records
