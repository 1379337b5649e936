-- The stored and exported entries with their place among those of their id; 1 is the one to keep.
SELECT * EXCLUDE (updated), row_number() OVER (
    PARTITION BY id
    ORDER BY if(strftime(updated, '%Y-%m-%d %H:%M:%S') = updated_at, updated, NULL) DESC NULLS LAST,
        source = 'export' DESC, url DESC NULLS LAST, owner_id DESC NULLS LAST,
        name DESC NULLS LAST, language DESC NULLS LAST, created_at DESC NULLS LAST,
        forked_from DESC NULLS LAST, deleted DESC NULLS LAST, updated_at DESC NULLS LAST
) AS place
FROM (
    SELECT *, try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated
    FROM (
        SELECT *, 'stored' AS source FROM repo_catalog
        UNION ALL
        SELECT *, 'export' FROM export_rows
    )
)
WHERE id IS NOT NULL
