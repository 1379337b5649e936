SELECT line_id, id_text, download_id FROM parsed_lines WHERE well_formed
