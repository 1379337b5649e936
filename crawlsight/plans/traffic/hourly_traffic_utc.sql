WITH timed AS (
    SELECT download_id,
        retrieval_stage = 'api_client.rb' AND starts_with(rest, 'Failed') AS failed,
        date_trunc('hour', logged_at - to_minutes(if(zone[1] = '-', -1, 1)
            * (try_cast(zone[2:3] AS INTEGER) * 60 + try_cast(zone[5:6] AS INTEGER)))) AS hour_utc
    FROM (SELECT *, right(time_text, 6) AS zone FROM parsed_lines WHERE reason IS NULL)
    WHERE regexp_full_match(zone, '[+-]\d\d:\d\d') AND zone[2:3] <= '14' AND zone[5:6] <= '59'
), hours AS (
    SELECT unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM timed
)
SELECT hour_utc, count(download_id) AS n_records, count(*) FILTER (failed) AS n_failed,
    count(DISTINCT download_id) AS n_clients
FROM hours
LEFT JOIN timed USING (hour_utc)
GROUP BY hour_utc
