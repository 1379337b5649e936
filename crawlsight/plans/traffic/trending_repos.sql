WITH days AS (
    SELECT log_date, repo, count(*) AS n
    FROM stored_records
    WHERE is_api AND repo <> ''
    GROUP BY ALL
), gains AS (
    SELECT days.*, coalesce(earlier.n, 0) AS n_before, days.n - n_before AS gain
    FROM days
    LEFT JOIN days AS earlier ON earlier.repo = days.repo AND earlier.log_date = days.log_date - 1
)
SELECT log_date,
    CAST(row_number() OVER (PARTITION BY log_date ORDER BY gain DESC, repo) AS INTEGER) AS position,
    repo, n, n_before, gain
FROM gains
WHERE gain > 0
QUALIFY position <= 10
