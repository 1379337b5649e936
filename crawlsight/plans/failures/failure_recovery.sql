WITH numbered AS (
    SELECT record_id, url, logged_at, download_id, failed,
        row_number() OVER (ORDER BY logged_at, record_id) AS place
    FROM stored_requests
)
SELECT failure.record_id, failure.url, success.record_id AS recovery_record_id,
    (epoch_us(success.logged_at) - epoch_us(failure.logged_at)) // 1000000 AS wait_seconds,
    success.download_id = failure.download_id AS same_client
FROM (FROM numbered WHERE failed) AS failure
ASOF LEFT JOIN (FROM numbered WHERE NOT failed) AS success
    ON success.url = failure.url AND failure.place < success.place
