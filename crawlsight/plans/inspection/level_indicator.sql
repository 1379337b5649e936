SELECT record_id, debug_level, if(debug_level = 'WARN', 1, 0) AS is_warn FROM log_records
