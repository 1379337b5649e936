-- Every raw line with its five text fields, its typed time and client, and why it is no record.
SELECT *, CASE
        WHEN line_text = '' THEN 'empty'
        WHEN NOT well_formed THEN 'malformed'
        WHEN logged_at IS NULL THEN 'bad_time'
        WHEN download_id IS NULL THEN 'bad_client'
    END AS reason
FROM (
    SELECT *,
        debug_level <> '' AS well_formed,
        left(time_text, -6) AS local_text,
        CASE WHEN regexp_full_match(
                local_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?')
            THEN try_cast(
                if(length(local_text) = 16, local_text || ':00', left(local_text, 26)) AS TIMESTAMP)
        END AS logged_at,
        CASE WHEN regexp_full_match(id_text, '[+-]?\d+') THEN try_cast(id_text AS INTEGER)
        END AS download_id
    FROM (
        SELECT *, unnest(regexp_extract(
            line_text,
            '^([^\t-\r ]+), ([^\t-\r ]+), crawler-([^\t-\r ]+) -- ([^\t-\r ]+): '
                || '([^\r\n\x{85}\x{2028}\x{2029}]*)$',
            ['debug_level', 'time_text', 'id_text', 'retrieval_stage', 'rest']))
        FROM (
            SELECT 'log_lines' AS origin, * FROM log_lines
            UNION ALL
            SELECT 'trial_lines', * FROM trial_lines
        )
    )
)
