WITH metered AS (
    SELECT *, lead(logged_at, 1, logged_at) OVER client AS next_at,
        row_number() OVER client - count(*) FILTER (remaining = 0) OVER client AS outage
    FROM stored_requests
    WHERE remaining IS NOT NULL
    WINDOW client AS (PARTITION BY download_id ORDER BY logged_at, record_id)
), outages AS (
    SELECT download_id, count(*) FILTER (failed) AS refused,
        (epoch_us(max(next_at)) - epoch_us(min(logged_at))) // 1000000 AS duration
    FROM metered
    WHERE remaining = 0
    GROUP BY download_id, outage
)
SELECT download_id, count(*) AS n_outages, CAST(sum(refused) AS BIGINT) AS n_refused,
    CAST(sum(duration) AS BIGINT) AS total_seconds, max(duration) AS longest_seconds
FROM outages
GROUP BY download_id
