WITH postings AS (
    SELECT unnest(['download_id', 'debug_level', 'retrieval_stage', 'repo']) AS field_name,
        unnest([CAST(download_id AS VARCHAR), debug_level, retrieval_stage, repo]) AS value,
        logged_at
    FROM stored_records
), lookups AS (
    SELECT lookup_id, field_name, CASE
            WHEN field_name <> 'download_id' THEN wanted
            WHEN regexp_full_match(wanted, '[+-]?\d+')
                THEN CAST(try_cast(wanted AS INTEGER) AS VARCHAR)
        END AS value
    FROM lookup_requests
    WHERE field_name IN ('download_id', 'debug_level', 'retrieval_stage', 'repo')
)
SELECT lookup_id, count(logged_at) AS n_records, min(logged_at) AS first_at,
    max(logged_at) AS last_at
FROM lookups
LEFT JOIN postings USING (field_name, value)
GROUP BY lookup_id
