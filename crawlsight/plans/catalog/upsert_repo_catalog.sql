SELECT * EXCLUDE (place) FROM ranked_entries WHERE place = 1
