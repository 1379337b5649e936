WITH visits AS (SELECT DISTINCT log_date, repo FROM stored_records WHERE is_api AND repo <> '')
SELECT day AS log_date, count(*) FILTER (visits.log_date = day) AS n_active,
    count(DISTINCT repo) - count(DISTINCT repo) FILTER (visits.log_date < day) AS n_new,
    count(DISTINCT repo) AS n_known
FROM (SELECT DISTINCT log_date AS day FROM visits)
JOIN visits ON visits.log_date <= day
GROUP BY day
