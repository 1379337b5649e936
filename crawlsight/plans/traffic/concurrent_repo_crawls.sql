WITH calls AS (
    SELECT repo, download_id, logged_at FROM stored_records WHERE is_api AND repo <> ''
)
SELECT repo, count(*) AS n_records, count(*) FILTER (contested) AS n_contested,
    count(DISTINCT download_id) FILTER (contested) AS n_clients,
    min(logged_at) FILTER (contested) AS first_at
FROM (
    SELECT *, EXISTS (
        FROM calls AS rival
        WHERE rival.repo = calls.repo AND rival.download_id <> calls.download_id
            AND abs(epoch_us(rival.logged_at) - epoch_us(calls.logged_at)) <= 60000000
    ) AS contested
    FROM calls
)
GROUP BY repo
HAVING n_contested > 0
