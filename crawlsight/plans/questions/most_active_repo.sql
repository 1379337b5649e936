SELECT repo, n FROM sort_by_count WHERE position = 1
