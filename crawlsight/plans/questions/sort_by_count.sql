SELECT repo, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, repo) AS position
FROM stored_records
WHERE is_api AND repo <> ''
GROUP BY repo
