SELECT line_id, log_file, line_text FROM parsed_lines WHERE well_formed
