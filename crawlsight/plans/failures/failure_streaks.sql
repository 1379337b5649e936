SELECT arg_min(record_id, place) AS first_record_id, download_id, min(logged_at) AS started_at,
    max(logged_at) AS ended_at, count(*) AS n_failed, max(place) < max(n_requests) AS recovered
FROM (
    SELECT *, count(*) OVER (PARTITION BY download_id) AS n_requests,
        row_number() OVER (PARTITION BY download_id ORDER BY logged_at, record_id) AS place,
        row_number() OVER (PARTITION BY download_id, failed ORDER BY logged_at, record_id) AS alike
    FROM stored_requests
)
WHERE failed
GROUP BY download_id, place - alike
HAVING count(*) >= 3
