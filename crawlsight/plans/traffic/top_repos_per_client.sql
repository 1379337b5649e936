SELECT download_id,
    CAST(row_number() OVER (PARTITION BY download_id ORDER BY n DESC, repo) AS INTEGER) AS position,
    repo, n, n / sum(n) OVER (PARTITION BY download_id) AS share
FROM (
    SELECT download_id, repo, count(*) AS n
    FROM stored_records
    WHERE is_api AND repo <> ''
    GROUP BY ALL
)
QUALIFY position <= 5
