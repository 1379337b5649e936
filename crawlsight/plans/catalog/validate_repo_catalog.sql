SELECT rule, n_rows
FROM (
    SELECT
        count(*) FILTER (id IS NULL OR NOT regexp_full_match(id, '\d+')) AS bad_id,
        count(*) FILTER (id IS NOT NULL AND n_with_id > 1) AS repeated_id,
        count(*) FILTER (name IS NULL OR name = '') AS missing_name,
        count(*) FILTER (name <> '' AND n_with_name > 1) AS shared_name,
        count(*) FILTER (ends_with(url, '/' || name) IS NOT TRUE) AS url_mismatch,
        count(*) FILTER (created_time IS NULL) AS bad_created_at,
        count(*) FILTER (updated_time IS NULL) AS bad_updated_at,
        count(*) FILTER (updated_time < created_time) AS updated_before_created,
        count(*) FILTER (deleted IS NULL OR deleted NOT IN ('0', '1')) AS bad_deleted,
        count(*) FILTER (forked_from IS NOT NULL AND NOT has_parent) AS unknown_parent
    FROM (
        SELECT *, count(*) OVER (PARTITION BY id) AS n_with_id,
            count(*) OVER (PARTITION BY name) AS n_with_name,
            EXISTS (FROM repo_catalog WHERE id = entry.forked_from) AS has_parent
        FROM catalog_entries AS entry
    )
)
UNPIVOT (n_rows FOR rule IN (COLUMNS(*)))
