SELECT 'log_record_count' AS question, CAST(NULL AS VARCHAR) AS answer, count(*) AS n
FROM new_records
UNION ALL
SELECT 'warn_count', NULL, count(*) FROM new_records WHERE debug_level = 'WARN'
UNION ALL
SELECT 'api_distinct_repos', NULL, count(DISTINCT repo) FROM new_records WHERE is_api
UNION ALL
SELECT CASE board
        WHEN 'client_requests' THEN 'top_client_by_requests'
        WHEN 'client_failures' THEN 'top_client_by_failures'
        WHEN 'hours' THEN 'most_active_hour'
        WHEN 'repos' THEN 'most_active_repo'
        WHEN 'failing_keys' THEN 'top_failing_access_key'
    END, entry, n
FROM ranked_boards
WHERE is_new AND position = 1
