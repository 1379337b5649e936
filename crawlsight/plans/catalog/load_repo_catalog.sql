SELECT * FROM export_rows
