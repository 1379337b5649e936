SELECT record_id, download_id, logged_at, failed, url, endpoint, status_code, api_key, address,
    remaining, latency_ms
FROM stored_requests
