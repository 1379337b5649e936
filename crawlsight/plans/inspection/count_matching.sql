SELECT count(*) AS n FROM log_records WHERE debug_level IN ('ERROR', 'FATAL')
