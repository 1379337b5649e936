SELECT log_date, endpoint, n, mean_ms, sorted[(50 * n + 99) // 100] AS p50_ms,
    sorted[(95 * n + 99) // 100] AS p95_ms, sorted[(99 * n + 99) // 100] AS p99_ms,
    sorted[n] AS max_ms
FROM (
    SELECT log_date, endpoint, count(*) AS n, avg(latency_ms) AS mean_ms,
        list(latency_ms ORDER BY latency_ms) AS sorted
    FROM stored_requests
    WHERE NOT failed AND latency_ms IS NOT NULL
    GROUP BY ALL
)
