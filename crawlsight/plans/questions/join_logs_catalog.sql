SELECT record_id, debug_level, logged_at, download_id, retrieval_stage, rest, repo, entry.*
FROM stored_records AS record
JOIN repo_catalog AS entry ON entry.name = record.name AND record.name <> ''
