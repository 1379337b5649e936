SELECT count(*) AS n FROM join_logs_catalog
