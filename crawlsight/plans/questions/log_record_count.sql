SELECT count(*) AS n FROM parsed_lines WHERE reason IS NULL
