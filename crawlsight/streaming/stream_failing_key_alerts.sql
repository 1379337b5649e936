SELECT window_start, access_key, count(*) AS n_failed, max(logged_at) AS last_at
FROM (
    SELECT access_key, logged_at,
        time_bucket(INTERVAL 5 MINUTE, logged_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM stored_records
    WHERE opens_failed AND contains(rest, 'Access')
)
GROUP BY window_start, access_key
HAVING count(*) >= 5
