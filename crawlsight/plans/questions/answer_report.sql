SELECT * FROM log_profile_report
UNION ALL
SELECT * FROM catalog_match_report
UNION ALL
SELECT if(method = 'scan', 'client_distinct_repos', 'client_distinct_repos_indexed'), NULL, n_values
FROM client_index_report
