SELECT record_id, download_id, logged_at, url
FROM stored_requests AS failure
WHERE failed AND NOT EXISTS (
    FROM stored_requests AS success
    WHERE NOT success.failed AND success.download_id = failure.download_id
        AND success.url = failure.url
        AND success.logged_at BETWEEN failure.logged_at AND failure.logged_at + INTERVAL 600 SECOND
)
