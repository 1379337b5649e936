SELECT name, count(*) AS n
FROM join_logs_catalog
WHERE contains(rest, 'Failed')
GROUP BY name
ORDER BY n DESC, name
LIMIT 1
