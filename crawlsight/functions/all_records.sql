-- The records of the typed log and of the raw lines (is_new), with what their messages tell.
SELECT * EXCLUDE (origin), origin = 'log_lines' AS is_new
FROM records_of_all_releases
WHERE origin <> 'trial_lines'
