SELECT hour, count(*) AS n FROM stored_records GROUP BY hour ORDER BY n DESC, hour LIMIT 1
