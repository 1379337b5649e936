-- The records of the typed log, with what their messages tell.
SELECT * FROM all_records WHERE NOT is_new
