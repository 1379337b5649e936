-- The records among the raw lines, with what their messages tell. record_id is the line_id.
SELECT * FROM all_records WHERE is_new
