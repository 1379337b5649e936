SELECT * FROM count_by_key ORDER BY n DESC, download_id LIMIT 1
