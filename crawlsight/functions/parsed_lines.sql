-- The lines of the regular raw log, with their fields.
SELECT * EXCLUDE (origin) FROM all_lines WHERE origin = 'log_lines'
