SELECT access_key, count(*) AS n
FROM stored_records
WHERE opens_failed AND contains(rest, 'Access')
GROUP BY access_key
ORDER BY n DESC, access_key
LIMIT 1
