WITH judged AS (
    SELECT userid, moment, level, min(log_date) - utc_day > 2 AS is_late
    FROM plays WHERE ts IS NOT NULL GROUP BY userid, sessionid, moment, utc_day, artist, song, level
)
SELECT date_trunc('hour', moment) AS hour_start, level, count(*) FILTER (NOT is_late) AS plays,
    count(DISTINCT userid) FILTER (NOT is_late) AS listeners, count(*) FILTER (is_late) AS late_plays
FROM judged GROUP BY 1, 2
