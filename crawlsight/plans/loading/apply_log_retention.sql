SELECT date_trunc('hour', logged_at) AS hour_start, download_id, retrieval_stage, debug_level,
    count(*) FILTER (stays) AS n_kept, count(*) FILTER (NOT stays) AS n_folded,
    CAST(coalesce(sum(length(rest)) FILTER (stays), 0) AS BIGINT) AS kept_chars
FROM (
    SELECT *, logged_at >= '2024-03-01' OR debug_level IN ('WARN', 'ERROR', 'FATAL') AS stays
    FROM log_records
)
GROUP BY ALL
