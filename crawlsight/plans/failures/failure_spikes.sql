WITH quarters AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, logged_at) AS window_start, count(*) AS n_records,
        count(*) FILTER (opens_failed) AS n_failed
    FROM stored_records
    WHERE is_api
    GROUP BY ALL
)
SELECT *, sum(n_failed) OVER last_day / sum(n_records) OVER last_day AS baseline_rate,
    coalesce(n_failed >= 5 AND n_failed * sum(n_records) OVER last_day
        >= 2 * n_records * sum(n_failed) OVER last_day, false) AS is_spike
FROM quarters
WINDOW last_day AS (
    ORDER BY window_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING)
