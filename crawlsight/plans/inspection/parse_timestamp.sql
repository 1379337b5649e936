SELECT line_id, time_text, logged_at FROM parsed_lines WHERE well_formed
