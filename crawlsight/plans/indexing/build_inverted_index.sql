SELECT download_id, count(*) AS n_records, min(logged_at) AS first_at, max(logged_at) AS last_at,
    CAST(sum(length(rest)) AS BIGINT) AS rest_chars
FROM log_records
GROUP BY download_id
