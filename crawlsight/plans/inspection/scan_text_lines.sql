SELECT line_text FROM log_lines
