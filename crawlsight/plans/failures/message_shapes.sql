SELECT retrieval_stage,
    array_to_string(
        [if(regexp_matches(word, '[0-9/]'), '*', word) FOR word IN string_split(rest, ' ')], ' '
    ) AS shape,
    count(*) AS n_records, count(DISTINCT download_id) AS n_clients, min(logged_at) AS first_at,
    max(logged_at) AS last_at, min(record_id) AS example_record_id
FROM log_records
WHERE debug_level IN ('WARN', 'ERROR', 'FATAL')
GROUP BY ALL
