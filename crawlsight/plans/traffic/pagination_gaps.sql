WITH asked AS (
    SELECT failed, string_split(url, '?')[1] AS listing, coalesce([
        parameter[6:] FOR parameter IN string_split(url[length(listing) + 2:], '&')
        IF starts_with(parameter, 'page=')
    ][1], '1') AS number,
    if(regexp_full_match(number, '\d{1,9}'), try_cast(number AS INTEGER), 0) AS page
    FROM stored_requests
), bounds AS (
    SELECT listing, page FROM asked WHERE page > 0 AND NOT failed
    UNION
    SELECT listing, unnest([0, max(page) + 1]) FROM asked GROUP BY listing HAVING max(page) > 1
), gaps AS (
    SELECT listing, page + 1 AS first_page,
        lead(page) OVER (PARTITION BY listing ORDER BY page) - 1 AS last_page
    FROM bounds
    QUALIFY first_page <= last_page
)
SELECT listing, first_page, last_page,
    count(*) FILTER (page BETWEEN first_page AND last_page) AS n_failed
FROM gaps
JOIN asked USING (listing)
GROUP BY ALL
