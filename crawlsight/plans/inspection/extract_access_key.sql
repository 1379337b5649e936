SELECT record_id, access_key FROM stored_records WHERE contains(rest, 'Access')
