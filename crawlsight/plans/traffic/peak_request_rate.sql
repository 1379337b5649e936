SELECT download_id, count(*) AS n_records, max(load) AS peak_load,
    first(logged_at ORDER BY load DESC, logged_at) AS peak_at
FROM (
    SELECT download_id, logged_at, count(*) OVER (
        PARTITION BY download_id ORDER BY epoch_us(logged_at) RANGE 3599999999 PRECEDING) AS load
    FROM stored_records
    WHERE is_api
)
GROUP BY download_id
