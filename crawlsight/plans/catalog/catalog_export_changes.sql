WITH best AS (
    SELECT id, source, place,
        [url, owner_id, name, language, created_at, forked_from, deleted, updated_at] AS cells
    FROM ranked_entries
    QUALIFY place = min(place) OVER (PARTITION BY id, source)
)
SELECT id,
    CASE
        WHEN kept.place IS NULL THEN 'new'
        WHEN sent.place IS NULL THEN 'missing'
        WHEN kept.cells IS NOT DISTINCT FROM sent.cells THEN 'unchanged'
        WHEN sent.place = 1 THEN 'updated'
        ELSE 'outdated'
    END AS change,
    CASE WHEN change NOT IN ('new', 'missing') THEN coalesce(array_to_string(list_filter(
        ['url', 'owner_id', 'name', 'language', 'created_at', 'forked_from', 'deleted',
            'updated_at'],
        lambda field, i: kept.cells[i] IS DISTINCT FROM sent.cells[i]
    ), ','), '') END AS fields
FROM (FROM best WHERE source = 'stored') AS kept
FULL JOIN (FROM best WHERE source = 'export') AS sent USING (id)
