WITH record_words AS (
    SELECT DISTINCT record_id, logged_at,
        lower(unnest(regexp_extract_all(rest, '[A-Za-z0-9]+'))) AS word
    FROM log_records
), search_words AS (
    SELECT *, count(*) OVER (PARTITION BY lookup_id) AS n_words
    FROM (
        SELECT DISTINCT lookup_id, lower(unnest(regexp_extract_all(wanted, '[A-Za-z0-9]+'))) AS word
        FROM lookup_requests
        WHERE field_name = 'words'
    )
), hits AS (
    SELECT lookup_id, record_id, logged_at
    FROM search_words
    JOIN record_words USING (word)
    GROUP BY lookup_id, record_id, logged_at, n_words
    HAVING count(*) = n_words
)
SELECT lookup_id, count(record_id) AS n_records,
    first(record_id ORDER BY logged_at DESC, record_id DESC) AS newest_record_id
FROM lookup_requests
LEFT JOIN hits USING (lookup_id)
WHERE field_name = 'words'
GROUP BY lookup_id
