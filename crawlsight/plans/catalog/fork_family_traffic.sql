WITH families AS (
    SELECT root_id, count(*) AS n_members FROM fork_roots WHERE root_id IS NOT NULL GROUP BY root_id
), family_repos AS (
    SELECT DISTINCT root_id, repo FROM fork_roots JOIN catalog_entries USING (id) WHERE repo <> ''
)
SELECT root_id, n_members, count(record_id) AS n_records, count(*) FILTER (opens_failed) AS n_failed
FROM families
LEFT JOIN family_repos USING (root_id)
LEFT JOIN (FROM stored_records WHERE is_api) USING (repo)
GROUP BY ALL
