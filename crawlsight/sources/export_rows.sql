-- The rows of the archived CSV export as nine columns.
SELECT cells[1] AS id, cells[2] AS url, cells[3] AS owner_id, cells[4] AS name,
    cells[5] AS language, cells[6] AS created_at, cells[7] AS forked_from, cells[8] AS deleted,
    cells[9] AS updated_at
FROM (
    SELECT [
        nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM catalog_lines
    WHERE trim(line_text, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY csv_file ORDER BY line_id) > 1
)
