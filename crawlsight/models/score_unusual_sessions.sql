WITH steps AS (
    SELECT is_new, download_id, session, logged_at, [retrieval_stage, debug_level] AS state,
        lag([retrieval_stage, debug_level]) OVER (
            PARTITION BY is_new, download_id, session ORDER BY logged_at, record_id) AS origin
    FROM session_records
), seen AS (
    SELECT origin, state, count(*) AS n_seen FROM steps WHERE NOT is_new GROUP BY ALL
), departures AS (
    SELECT origin, count(*) AS n_departures FROM steps WHERE NOT is_new GROUP BY origin
)
SELECT download_id, min(logged_at) AS started_at, count(origin) AS n_steps,
    avg(-ln((coalesce(n_seen, 0) + 1)
        / (coalesce(n_departures, 0) + (SELECT count(DISTINCT state) FROM seen) + 1)))
        FILTER (origin IS NOT NULL) AS surprise
FROM steps
LEFT JOIN seen USING (origin, state)
LEFT JOIN departures USING (origin)
WHERE is_new
GROUP BY download_id, session
HAVING n_steps > 0
