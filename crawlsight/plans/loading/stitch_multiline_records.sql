WITH frames AS (
    SELECT line_id, line_text,
        max(line_id) FILTER (NOT starts_with(line_text, chr(9)))
            OVER (PARTITION BY log_file ORDER BY line_id) AS head_id
    FROM log_lines
    QUALIFY starts_with(line_text, chr(9))
)
SELECT head.line_id, download_id, logged_at, rest, count(*) AS n_frames,
    string_agg(frames.line_text, chr(10) ORDER BY frames.line_id) AS trace
FROM frames
JOIN parsed_lines AS head ON head.line_id = head_id AND reason IS NULL
GROUP BY ALL
