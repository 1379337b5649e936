SELECT * FROM log_records WHERE contains(rest, 'Access')
