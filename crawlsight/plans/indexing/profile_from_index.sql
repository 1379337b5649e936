WITH postings AS (
    SELECT unnest(['download_id', 'debug_level', 'retrieval_stage', 'repo']) AS field_name,
        unnest([CAST(download_id AS VARCHAR), debug_level, retrieval_stage, repo]) AS value, *
    FROM stored_records
), matches AS (
    SELECT *, (field_name, wanted) AS asked
    FROM (
        SELECT DISTINCT field_name, wanted, CASE
                WHEN field_name <> 'download_id' THEN wanted
                WHEN regexp_full_match(wanted, '[+-]?\d+')
                    THEN CAST(try_cast(wanted AS INTEGER) AS VARCHAR)
            END AS value
        FROM lookup_requests
    )
    JOIN postings USING (field_name, value)
), counted AS (
    SELECT *,
        count(*) FILTER (is_api) OVER (PARTITION BY asked, download_id) AS n_client,
        count(*) FILTER (is_api AND opens_failed) OVER (PARTITION BY asked, download_id) AS n_failed,
        count(*) OVER (PARTITION BY asked, hour) AS n_hour,
        count(*) FILTER (is_api AND repo <> '') OVER (PARTITION BY asked, repo) AS n_repo,
        count(access_key) FILTER (opens_failed) OVER (PARTITION BY asked, access_key) AS n_key
    FROM matches
)
SELECT field_name, wanted, count(*) AS n_records, count(*) FILTER (debug_level = 'WARN') AS n_warn,
    count(DISTINCT repo) AS n_values, count(DISTINCT nullif(repo, '')) AS n_repos,
    first(download_id ORDER BY n_client DESC, download_id) FILTER (n_client > 0) AS top_client,
    first(download_id ORDER BY n_failed DESC, download_id) FILTER (n_failed > 0)
        AS top_failing_client,
    first(hour ORDER BY n_hour DESC, hour) AS busiest_hour,
    first(repo ORDER BY n_repo DESC, repo) FILTER (n_repo > 0) AS top_repo,
    first(access_key ORDER BY n_key DESC, access_key) FILTER (n_key > 0) AS top_failing_key
FROM counted
GROUP BY field_name, wanted
