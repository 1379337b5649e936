SELECT line_id, debug_level, time_text, id_text, retrieval_stage, rest, logged_at, download_id
FROM parsed_lines
WHERE well_formed
