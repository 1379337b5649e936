-- All records with the number of their session within their table and client.
SELECT *, count(*) FILTER (opens_session) OVER client AS session
FROM (
    SELECT *, logged_at > lag(logged_at) OVER client + INTERVAL 300 SECOND AS opens_session
    FROM all_records
    WINDOW client AS (PARTITION BY is_new, download_id ORDER BY logged_at, record_id)
)
WINDOW client AS (PARTITION BY is_new, download_id ORDER BY logged_at, record_id)
