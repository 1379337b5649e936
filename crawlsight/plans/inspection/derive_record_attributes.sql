SELECT record_id, hour, if(debug_level = 'WARN', 1, 0) AS is_warn, repo, name, access_key
FROM stored_records
