WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY download_id) AS size
    FROM (SELECT DISTINCT download_id, repo FROM stored_records WHERE repo <> '')
)
SELECT a.download_id AS client_a, b.download_id AS client_b, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS jaccard
FROM visits AS a
JOIN visits AS b ON a.repo = b.repo AND a.download_id < b.download_id
GROUP BY client_a, client_b, a.size, b.size
