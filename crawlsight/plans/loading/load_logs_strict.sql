SELECT log_file, count(*) AS n_lines,
    count(*) FILTER (NOT well_formed) AS n_malformed,
    count(*) FILTER (well_formed AND reason IS NOT NULL) AS n_invalid,
    n_invalid = 0 AS accepted,
    if(accepted, n_lines - n_malformed, 0) AS n_loaded
FROM parsed_lines
GROUP BY log_file
