SELECT * FROM log_records WHERE starts_with(rest, 'Failed')
