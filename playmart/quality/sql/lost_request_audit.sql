WITH sessions AS (
    SELECT min(utc_day) AS start_date, list(DISTINCT iteminsession::BIGINT) AS positions
    FROM requests WHERE sessionid IS NOT NULL AND iteminsession >= 0 GROUP BY sessionid
), holes AS (
    SELECT start_date, len(positions) AS seen,
        len([n FOR n IN range(list_max(positions)) IF NOT list_contains(positions, n)]) AS missing
    FROM sessions
)
SELECT start_date, count(*) AS sessions, count(*) FILTER (missing > 0) AS incomplete_sessions,
    sum(seen)::BIGINT AS received, sum(missing)::BIGINT AS lost, lost / (received + lost) AS loss_rate
FROM holes GROUP BY start_date
