SELECT line_id, log_file, debug_level, logged_at, download_id, retrieval_stage, rest
FROM parsed_lines
WHERE reason IS NULL
