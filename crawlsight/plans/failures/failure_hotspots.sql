WITH slices AS (
    SELECT download_id, endpoint, log_date, count(*) AS n_requests,
        count(*) FILTER (failed) AS n_failed,
        max(n_requests) OVER () AS all_requests, max(n_failed) OVER () AS all_failed
    FROM stored_requests
    GROUP BY CUBE (download_id, endpoint, log_date)
)
SELECT download_id, endpoint, log_date, n_requests, n_failed,
    (n_failed / n_requests) / (all_failed / all_requests) AS lift
FROM slices
WHERE n_requests >= 20 AND all_failed > 0 AND n_failed * all_requests >= 2 * n_requests * all_failed
