WITH streams AS (
    SELECT moment AS began, moment + to_seconds(floor(length)) AS ended
    FROM (SELECT DISTINCT userid, sessionid, moment, length FROM plays)
    WHERE moment IS NOT NULL AND length BETWEEN 1 AND 86400
), instants AS (
    SELECT began AS instant FROM streams
    UNION SELECT unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) FROM streams
), counted AS (
    SELECT instant, count(*) AS running, count(*) FILTER (began = instant) AS beginning
    FROM instants JOIN streams ON began <= instant AND instant < ended GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, sum(beginning)::BIGINT AS started, max(running) AS peak,
    first(instant ORDER BY running DESC, instant) AS peak_at
FROM counted GROUP BY 1
