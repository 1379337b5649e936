WITH pairs AS (
    SELECT name, rest FROM new_records JOIN export_rows USING (name) WHERE name <> ''
)
SELECT 'catalog_record_count' AS question, CAST(NULL AS VARCHAR) AS answer, count(*) AS n
FROM export_rows
UNION ALL
SELECT 'catalog_match_count', NULL, count(*) FROM pairs
UNION ALL (
    SELECT 'top_failing_catalog_repo', name, count(*) AS n
    FROM pairs
    WHERE contains(rest, 'Failed')
    GROUP BY name
    ORDER BY n DESC, name
    LIMIT 1
)
