SELECT record_id, download_id, repo,
    is_api AND opens_failed AS api_failure,
    opens_failed AND contains(rest, 'Access') AS key_failure,
    contains(rest, 'Failed') AND repo <> '' AS repo_failure
FROM stored_records
WHERE api_failure OR key_failure OR repo_failure
