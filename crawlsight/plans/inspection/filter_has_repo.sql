SELECT record_id, debug_level, logged_at, download_id, retrieval_stage, rest, repo
FROM stored_records
WHERE repo <> ''
