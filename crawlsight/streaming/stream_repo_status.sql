SELECT repo, logged_at AS last_at, download_id AS last_client, failed AS last_failed,
    status_code AS last_status, count(*) OVER (PARTITION BY repo) AS n_requests
FROM stored_requests
WHERE repo <> ''
QUALIFY row_number() OVER (PARTITION BY repo ORDER BY logged_at DESC, record_id DESC) = 1
