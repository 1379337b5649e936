-- Walks down from the roots, so ids on or below a cycle are never reached.
WITH RECURSIVE parents AS (
    SELECT id, min(forked_from) AS parent FROM repo_catalog WHERE id IS NOT NULL GROUP BY id
), roots AS (
    SELECT id, true AS listed FROM parents WHERE parent IS NULL
    UNION
    SELECT parent, false FROM parents WHERE parent NOT IN (SELECT id FROM parents)
), descent AS (
    SELECT id, id AS root_id, 0 AS depth, listed FROM roots
    UNION ALL
    SELECT parents.id, root_id, depth + 1, listed FROM descent JOIN parents ON parent = descent.id
)
SELECT id, root_id, depth, listed AS root_listed FROM parents LEFT JOIN descent USING (id)
