-- The requests of the typed log with their fields.
SELECT * EXCLUDE (origin) FROM all_requests WHERE origin = 'log_records'
