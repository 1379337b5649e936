SELECT log_file, count(*) AS n_records, count(*) FILTER (copy_number > 1) AS n_repeated_within,
    count(*) FILTER (copy_number = 1 AND log_file <> first_file) AS n_seen_before
FROM (
    SELECT log_file, [debug_level, retrieval_stage, rest] AS texts,
        row_number() OVER (PARTITION BY logged_at, download_id, texts, log_file) AS copy_number,
        first(log_file) OVER (PARTITION BY logged_at, download_id, texts ORDER BY middle, log_file)
            AS first_file
    FROM (
        SELECT *, quantile_disc(date_trunc('minute', logged_at), 0.5) OVER (PARTITION BY log_file)
            AS middle
        FROM type_log_records
    )
)
GROUP BY log_file
