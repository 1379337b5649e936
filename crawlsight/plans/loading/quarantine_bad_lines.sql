SELECT line_id, log_file, line_text, reason FROM parsed_lines WHERE reason IS NOT NULL
