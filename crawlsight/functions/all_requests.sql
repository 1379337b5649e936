-- The requests of all logs with their fields.
SELECT * EXCLUDE (pieces, labels, texts),
    opens_failed AS failed,
    pieces[1] AS url,
    coalesce(string_split(string_split(pieces[1], '?')[1], '/')[7], '') AS endpoint,
    nullif(texts[list_position(labels, 'Access: ')], '') AS api_key,
    nullif(texts[list_position(labels, 'IP: ')], '') AS address,
    try_cast(regexp_extract(texts[list_position(labels, 'Status code: ')], '^\d{1,9}$')
        AS INTEGER) AS status_code,
    try_cast(regexp_extract(texts[list_position(labels, 'Remaining: ')], '^\d{1,9}$')
        AS INTEGER) AS remaining,
    try_cast(regexp_extract(texts[list_position(labels, 'Total: ')], '^(\d{1,9}) ms$', 1)
        AS INTEGER) AS latency_ms
FROM (
    SELECT *,
        [left(piece, strpos(piece, ': ') + 1) FOR piece IN pieces[2:]] AS labels,
        [substr(piece, strpos(piece, ': ') + 2) FOR piece IN pieces[2:]] AS texts
    FROM (
        SELECT *, string_split(substr(rest, strpos(rest, 'URL: ') + 5), ', ') AS pieces
        FROM records_of_all_releases
        WHERE is_api AND regexp_matches(rest, '^(Successful|Failed) request\. URL: ')
    )
)
