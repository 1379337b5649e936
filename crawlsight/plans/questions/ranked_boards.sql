-- The five frequency tables of the typed log and of the raw lines (is_new), ranked.
SELECT is_new, board, coalesce(CAST(number AS VARCHAR), text) AS entry, count(*) AS n,
    row_number() OVER (PARTITION BY is_new, board ORDER BY count(*) DESC, number, text) AS position
FROM (
    SELECT is_new, 'client_requests' AS board, download_id AS number, NULL AS text
    FROM all_records WHERE is_api
    UNION ALL
    SELECT is_new, 'client_failures', download_id, NULL
    FROM all_records WHERE is_api AND opens_failed
    UNION ALL
    SELECT is_new, 'hours', hour, NULL
    FROM all_records
    UNION ALL
    SELECT is_new, 'repos', NULL, repo
    FROM all_records WHERE is_api AND repo <> ''
    UNION ALL
    SELECT is_new, 'failing_keys', NULL, access_key
    FROM all_records WHERE opens_failed AND contains(rest, 'Access')
)
GROUP BY is_new, board, number, text
