SELECT api_key, count(*) AS n_failed, count(*) FILTER (status_code = 401) AS n_unauthorized,
    count(*) FILTER (status_code = 403 AND remaining = 0) AS n_out_of_quota,
    count(DISTINCT download_id) AS n_clients, count(DISTINCT address) AS n_addresses,
    first(status_code ORDER BY n_of_status DESC, status_code) AS top_status,
    min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (
    SELECT *, count(status_code) OVER (PARTITION BY api_key, status_code) AS n_of_status
    FROM stored_requests
    WHERE failed AND api_key IS NOT NULL
)
GROUP BY api_key
