SELECT count(*) AS n FROM export_rows
