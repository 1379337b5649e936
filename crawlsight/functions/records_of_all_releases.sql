-- The records of all logs, with the table of their origin and what their messages tell.
SELECT *,
    CAST(logged_at AS DATE) AS log_date,
    CAST(hour(logged_at) AS INTEGER) AS hour,
    retrieval_stage = 'api_client.rb' AS is_api,
    starts_with(rest, 'Failed') AS opens_failed,
    if(len(path) >= 6 AND path[4] = 'repos', path[5] || '/' || path[6], '') AS repo,
    if(len(path) >= 6 AND path[4] = 'repos', path[6], '') AS name,
    string_split(rtrim(key_pieces[1], ' '), ' ')[-1] AS access_key
FROM (
    SELECT *,
        string_split(rtrim(replace(rest, '?', '/'), '/'), '/') AS path,
        [piece FOR piece IN string_split(rest, ',') IF contains(piece, 'Access')] AS key_pieces
    FROM (
        SELECT 'log_records' AS origin,
            record_id, debug_level, logged_at, download_id, retrieval_stage, rest
        FROM log_records
        UNION ALL
        SELECT origin, line_id, debug_level, logged_at, download_id, retrieval_stage, rest
        FROM all_lines
        WHERE reason IS NULL
    )
)
