WITH requests AS (
    SELECT endpoint, origin = 'trial_lines' AS is_trial, failed, if(failed, NULL, latency_ms) AS ms
    FROM all_requests
    WHERE origin <> 'log_records'
), pairs AS (
    SELECT endpoint, avg((sign(trial.ms - base.ms) + 1) / 2) AS p_slower
    FROM requests AS trial
    JOIN requests AS base USING (endpoint)
    WHERE trial.is_trial AND NOT base.is_trial
    GROUP BY endpoint
)
SELECT endpoint, count(*) FILTER (NOT is_trial) AS n_base, count(*) FILTER (is_trial) AS n_trial,
    avg(CAST(failed AS INTEGER)) FILTER (NOT is_trial) AS base_failure_rate,
    avg(CAST(failed AS INTEGER)) FILTER (is_trial) AS trial_failure_rate,
    quantile_disc(ms, 0.5) FILTER (NOT is_trial) AS base_p50_ms,
    quantile_disc(ms, 0.5) FILTER (is_trial) AS trial_p50_ms,
    p_slower
FROM requests
LEFT JOIN pairs USING (endpoint)
GROUP BY endpoint, p_slower
