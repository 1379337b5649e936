SELECT * FROM client_distinct_repos
