SELECT download_id, count(*) AS n FROM log_records GROUP BY download_id
