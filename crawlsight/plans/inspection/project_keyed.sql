SELECT repo AS key, record_id, debug_level, logged_at, download_id, retrieval_stage, rest
FROM stored_records
