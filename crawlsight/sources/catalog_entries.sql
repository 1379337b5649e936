-- The stored catalog with the repository in each URL and with its valid times.
SELECT *,
    if(len(path) >= 6 AND path[4] = 'repos', path[5] || '/' || path[6], '') AS repo,
    if(strftime(created, '%Y-%m-%d %H:%M:%S') = created_at, created, NULL) AS created_time,
    if(strftime(updated, '%Y-%m-%d %H:%M:%S') = updated_at, updated, NULL) AS updated_time
FROM (
    SELECT *,
        string_split(rtrim(replace(url, '?', '/'), '/'), '/') AS path,
        try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created,
        try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated
    FROM repo_catalog
)
