WITH RECURSIVE uses AS (
    SELECT DISTINCT download_id, api_key FROM stored_requests WHERE failed AND api_key IS NOT NULL
), reach AS (
    SELECT download_id, download_id AS reached FROM uses
    UNION
    SELECT reach.download_id, other.download_id
    FROM reach
    JOIN uses ON uses.download_id = reached
    JOIN uses AS other USING (api_key)
)
SELECT reach.download_id, min(reached) AS group_id, count(DISTINCT reached) AS n_clients,
    count(DISTINCT api_key) AS n_keys
FROM reach
JOIN uses ON uses.download_id = reached
GROUP BY reach.download_id
