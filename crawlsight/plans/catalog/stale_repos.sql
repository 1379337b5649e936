WITH latest AS (
    SELECT repo, updated_time, deleted
    FROM catalog_entries
    WHERE repo <> ''
    QUALIFY updated_time = max(updated_time) OVER (PARTITION BY repo)
), fetches AS (
    SELECT logged_at, failed, string_split(rtrim(replace(url, '?', '/'), '/'), '/') AS parts,
        if(parts[4] = 'repos', parts[5] || '/' || parts[6], NULL) AS repo
    FROM stored_requests
)
SELECT repo, updated_time AS updated_at, max(logged_at) FILTER (NOT failed) AS last_fetched_at
FROM latest
LEFT JOIN fetches USING (repo)
GROUP BY repo, updated_time
HAVING count(*) FILTER (deleted = '1' OR NOT failed AND logged_at >= updated_time) = 0
