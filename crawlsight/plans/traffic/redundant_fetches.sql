SELECT endpoint, count(*) AS n_fetches, count(*) FILTER (redundant) AS n_redundant,
    count(*) FILTER (redundant AND by_other) AS n_other_client,
    CAST(coalesce(sum(latency_ms) FILTER (redundant), 0) AS BIGINT) AS wasted_ms
FROM (
    SELECT endpoint, latency_ms,
        logged_at <= lag(logged_at) OVER same_url + INTERVAL 3600 SECOND AS redundant,
        download_id <> lag(download_id) OVER same_url AS by_other
    FROM stored_requests
    WHERE NOT failed
    WINDOW same_url AS (PARTITION BY url ORDER BY logged_at, record_id)
)
GROUP BY endpoint
