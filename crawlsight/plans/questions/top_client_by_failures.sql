SELECT download_id, count(*) AS n
FROM stored_records
WHERE is_api AND opens_failed
GROUP BY download_id
ORDER BY n DESC, download_id
LIMIT 1
