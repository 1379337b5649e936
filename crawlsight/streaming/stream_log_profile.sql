SELECT board, CAST(position AS INTEGER) AS position, entry, n
FROM ranked_boards
WHERE NOT is_new AND position <= 10
