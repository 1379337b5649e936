SELECT log_file, download_id, count(*) AS n_records,
    count(*) FILTER (lag_us > 300000000) AS n_late, max(lag_us) // 1000000 AS max_lag_seconds
FROM (
    SELECT log_file, download_id,
        max(epoch_us(logged_at)) OVER (PARTITION BY log_file, download_id ORDER BY line_id)
            - epoch_us(logged_at) AS lag_us
    FROM parsed_lines
    WHERE reason IS NULL
)
GROUP BY ALL
