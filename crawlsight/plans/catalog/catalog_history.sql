WITH versions AS (
    SELECT *, try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS valid_from,
        [url, owner_id, name, language, created_at, forked_from, deleted] AS tracked
    FROM ranked_entries
    WHERE strftime(valid_from, '%Y-%m-%d %H:%M:%S') = updated_at
    QUALIFY place = min(place) OVER (PARTITION BY id, updated_at)
), changes AS (
    SELECT * FROM versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, url, owner_id, name, language, created_at, forked_from, deleted, valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to
FROM changes
